"""The cheapest edits that make a conversation's roles alternate.

A valid conversation is empty, or an optional system turn followed by one or more pairs of
a user and an assistant turn. ``EditPaths`` takes the turns one at a time and holds, for
each role that may have come last, the cheapest edits so far. Edit strings are linked
nodes, each a letter after its parent's string, so that beginnings are shared.

Of equally cheap strings the one first in ASCII order wins. Where two strings part is
searched by binary lifting: every node knows its ancestors at distances 1, 2, 4 and so on,
and a rolling hash of its string tells whether two ancestors agree.
"""

from __future__ import annotations

KEEP, REROLE, DELETE, INSERT = "KRDI"
_REROLE_COST, _DELETE_COST, _INSERT_COST, _TRUNCATED_COST = 3, 4, 3, 3

#: What may have come last: nothing, a system turn, a user turn or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)

#: Turns after which the part that all edit strings share is written out.
_SETTLE_EVERY = 512

_BASE, _PRIME = 0x1F3D5B79, (1 << 61) - 1


class _Node:
    """An edit string: ``letter`` after the string of the node one up."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, parent: _Node | None, letter: str) -> None:
        self.letter = letter
        self.up: list[_Node] = []
        if parent is None:
            self.depth = self.hash = 0
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * _BASE + ord(letter)) % _PRIME
        above, level = parent, 0
        while True:
            self.up.append(above)
            if level >= len(above.up):
                break
            above, level = above.up[level], level + 1

    def ancestor(self, depth: int) -> _Node:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def letters_after(self, depth: int) -> str:
        found, node = [], self
        while node.depth > depth:
            found.append(node.letter)
            node = node.up[0]
        return "".join(reversed(found))


def _agree(a: _Node, b: _Node) -> bool:
    """Whether two nodes of the same depth have the same string. Equal hashes are verified letter by letter."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def _common(a: _Node, b: _Node) -> int:
    """The length of the longest common beginning of two strings."""
    depth = min(a.depth, b.depth)
    a, b = a.ancestor(depth), b.ancestor(depth)
    if _agree(a, b):
        return depth
    for level in reversed(range(len(a.up))):
        if level < len(a.up) and not _agree(a.up[level], b.up[level]):
            a, b = a.up[level], b.up[level]
    return a.depth - 1


def _precedes(a: _Node, b: _Node) -> bool:
    """ASCII order of two different strings."""
    common = _common(a, b)
    if common in (a.depth, b.depth):
        return a.depth < b.depth
    return a.ancestor(common + 1).letter < b.ancestor(common + 1).letter


class EditPaths:
    """Takes turns in order with ``add``; ``result`` then gives the cost and the edits."""

    def __init__(self) -> None:
        self._settled: list[str] = []
        self._turns = 0
        self._best: dict[int, tuple[int, _Node]] = {_NOTHING: (0, _Node(None, ""))}
        self._insert(self._best)

    @staticmethod
    def _offer(best: dict[int, tuple[int, _Node]], last: int, cost: int, parent: _Node, letter: str) -> None:
        held = best.get(last)
        if held is None or cost < held[0]:
            best[last] = cost, _Node(parent, letter)
        elif cost == held[0]:
            node = _Node(parent, letter)
            if _precedes(node, held[1]):
                best[last] = cost, node

    def _insert(self, best: dict[int, tuple[int, _Node]]) -> None:
        """Turns inserted here: at most a user and then an assistant turn, as more only cost more."""
        for before in (_NOTHING, _SYSTEM, _ASSISTANT):
            if before in best:
                self._offer(best, _USER, best[before][0] + _INSERT_COST, best[before][1], INSERT)
        if _USER in best:
            self._offer(best, _ASSISTANT, best[_USER][0] + _INSERT_COST, best[_USER][1], INSERT)

    def add(self, initial: str, must_go: bool, truncated: bool) -> None:
        """One turn, by the first letter of its role. A blank or repeated one ``must_go``."""
        best: dict[int, tuple[int, _Node]] = {}
        for last, (cost, node) in self._best.items():
            self._offer(best, last, cost + _DELETE_COST, node, DELETE)
            if must_go:
                continue
            kept = cost + _TRUNCATED_COST * truncated
            if initial == "s" and last == _NOTHING:
                self._offer(best, _SYSTEM, kept, node, KEEP)
            wanted, role = (_ASSISTANT, "a") if last == _USER else (_USER, "u")
            if initial == role:
                self._offer(best, wanted, kept, node, KEEP)
            else:
                self._offer(best, wanted, kept + _REROLE_COST, node, REROLE)
        self._insert(best)
        # After an assistant turn, all that may follow an empty start may follow too, but for a
        # system turn, which can be deleted. So a start that costs more than that never wins.
        limit = best[_ASSISTANT][0] + _DELETE_COST
        self._best = {last: found for last, found in best.items() if last in (_USER, _ASSISTANT) or found[0] <= limit}
        self._turns += 1
        if self._turns % _SETTLE_EVERY == 0:
            self._settle()

    def _settle(self) -> None:
        """Write out the beginning that all strings share, and hold only what comes after it."""
        first, *others = (node for _, node in self._best.values())
        common = min([_common(first, other) for other in others], default=first.depth)
        self._settled.append(first.ancestor(common).letters_after(0))
        root, held = _Node(None, ""), {}
        for last, (cost, node) in self._best.items():
            moved = root
            for letter in node.letters_after(common):
                if (id(moved), letter) not in held:
                    held[id(moved), letter] = _Node(moved, letter)
                moved = held[id(moved), letter]
            self._best[last] = cost, moved

    def result(self) -> tuple[int, str]:
        """The least cost, and the first letters of the edits in order."""
        cost, node = self._best[_ASSISTANT]
        if _NOTHING in self._best:
            other, empty = self._best[_NOTHING]
            if other < cost or (other == cost and _precedes(empty, node)):
                cost, node = other, empty
        return cost, "".join(self._settled) + node.letters_after(0)
