"""Replace personal data by surrogates: invented values of the same form.

A value gets the same surrogate wherever it stands, so references stay intact, and two
values never share one. Surrogates follow from a secret key: without it they can't be
traced back. With it, a later run over the same values gives the same ones.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import bounded
from basketry.sources.storage import cut_lineage

_EDGE, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"

#: Phone numbers: with a country code, an area code in brackets, ten digits as 3-3-4, a leading
#: zero (nine digits or more, so no dates), and nine as 3-2-2-2.
_PHONES = (
    r"\+[0-9]{1,3}[ -]?(?:\([0-9]{1,4}\)[ -]?)?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,4}",
    r"(?=(?:[() -]{0,2}[0-9]){9})(?:[0-9][ -]?)?\([0-9]{2,5}\)[ -]?[0-9]{2,8}(?:[ -][0-9]{2,5}){0,3}",
    r"(?:1[ .-])?[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}",
    r"(?<![0-9][./-])(?![0-9]{2}[./-][0-9]{2}[./-][0-9]{4})(?=(?:[ ./-]?[0-9]){9})0[0-9]{1,5}(?:[ ./-][0-9]{2,8}){1,5}",
    r"[6-9][0-9]{2}(?: [0-9]{2}){3}",
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

#: What counts as personal data, besides names.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "phone": "|".join(_PHONES),
    "number": r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    "address": rf"(?<![Vv]ersion )(?:{_OCTET}\.){{3}}{_OCTET}",
}

#: Numbers written without a break that may as well be time stamps or order numbers: they count only with a card's checksum.
_UNCLEAR = "^[0-9]{12,15}$"

#: Titles that announce a name, by the gender they tell.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"),
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"),
}

#: Letters that names are made of, by script: consonants, vowels, and how given names of either gender end.
LETTERS = {
    "Latin": ("bdfgklmnprstv", "aeiou", "a", "o"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу", "а", "н"),
    "Greek": ("βγδζθκλμνπρστφ", "αειου", "α", "ς"),
}

#: Draws that keep a value's length. Later ones are longer, each more than the one before.
_SAME_LENGTH = 8


def _titled(gender: str) -> str:
    titles = "|".join(TITLES[gender])
    return rf"{_EDGE}(?:{titles})\.? (\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?)"


def personal_values(text: Column) -> Column:
    """The distinct personal data of a text: an array of ``value`` and ``kind``.

    After a title, the last name is of kind ``surname`` and one before it ``female`` or ``male``.
    """

    def of_kind(values: Column, kind: str) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(kind).alias("kind")))

    found = [of_kind(F.regexp_extract_all(text, F.lit(f"{_EDGE}(?:{p}){_END}"), F.lit(0)), kind) for kind, p in PATTERNS.items()]
    found = [F.filter(values, lambda v: ~v["value"].rlike(_UNCLEAR) | F.call_function("luhn_check", v["value"])) for values in found]
    for gender in TITLES:
        names = F.transform(F.regexp_extract_all(text, F.lit(_titled(gender)), F.lit(1)), lambda n: F.split(n, " "))
        found.append(of_kind(F.transform(names, lambda n: F.element_at(n, -1)), "surname"))
        found.append(of_kind(F.transform(F.filter(names, lambda n: F.size(n) > 1), lambda n: n[0]), gender))
    return F.array_distinct(F.concat(*found))


def _pick(letters: str, roll: Column) -> Column:
    return F.substr(F.lit(letters), roll % len(letters) + 1, F.lit(1))


def _disguised(value: Column, kind: Column, digest: Column) -> Column:
    """``value`` with other digits and letters, of the same script and case; all else stays.

    Letters of scripts not in ``LETTERS`` become Latin ones.
    """
    plain = F.lower(value)
    names = kind.isin("surname", *TITLES)

    def letter(i: Column) -> Column:
        old = F.substr(plain, i, F.lit(1))
        roll = F.conv(F.substr(digest, (i * 2) % 126 + 1, F.lit(2)), 16, 10).cast("int")
        digit = _pick("0123456789", roll)
        new = F.when(old.between("0", "9"), digit)
        for letters, (consonants, vowels, female, male) in [*((f"Is{script}", own) for script, own in LETTERS.items()), ("L", LETTERS["Latin"])]:
            last = (i == F.length(value)) & names
            chosen = F.when(last & (kind == "female"), F.lit(female)).when(last & (kind == "male"), F.lit(male))
            chosen = chosen.when(i % 2 == 0, _pick(vowels, roll)).otherwise(_pick(consonants, roll))
            new = new.when(old.rlike(rf"^\p{{{letters}}}$"), chosen)
        new = new.when(old.rlike(r"^\p{N}$"), digit).otherwise(old)
        return F.when(F.substr(value, i, F.lit(1)) == old, new).otherwise(F.upper(new))

    return F.when(value == "", value).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1))), letter), ""))


def _lengthened(value: Column, kind: Column, more: int) -> Column:
    """``value`` with ``more`` letters or digits at its end."""
    last = F.lower(F.regexp_extract(value, r"\p{L}(?=\P{L}*$)", 0))
    return F.when(kind.isin("surname", *TITLES), F.concat(value, F.repeat(last, more))).otherwise(F.concat(value, F.lit("0" * more)))


def _candidate(key: str, turn: int) -> Column:
    """A surrogate for ``value``.

    Mail addresses at one host stay together, and top-level domains and country codes stay. Network
    addresses become any others.
    """
    value, kind = F.col("value"), F.col("kind")
    more = max(0, turn + 1 - _SAME_LENGTH)

    def longer(part: Column) -> Column:
        return _lengthened(part, kind, more) if more else part

    def digest(part: Column, turn: int) -> Column:
        return F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(turn)), part), 256).cast("string")

    host = F.regexp_extract(value, r"@(.*)\.[^.]*$", 1)
    mail = F.concat(
        _disguised(longer(F.substring_index(value, "@", 1)), kind, F.repeat(digest(value, turn), 2)),
        F.lit("@"),
        _disguised(host, kind, F.repeat(digest(host, 0), 2)),
        F.lit("."),
        F.substring_index(value, ".", -1),
    )
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ (-])", 0)
    rest = _disguised(longer(F.substr(value, F.length(code) + 1)), kind, F.repeat(digest(value, turn), 2))
    octets = [F.conv(F.substr(digest(value, turn), F.lit(4 * i + 1), F.lit(4)), 16, 10).cast("int") % 254 + 1 for i in range(4)]
    return F.when(kind == "email", mail).when(kind == "address", F.concat_ws(".", *octets)).otherwise(F.concat(code, rest))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """One row for each distinct ``value`` of ``values`` (with ``kind``): ``value`` and ``surrogate``.

    A candidate that another value has, or that is itself a value, is drawn anew, until all
    differ. Where a form has too few free ones left, surrogates grow longer than their values
    with each draw, so every value gets one. A value found as several kinds counts as the
    first of them.
    """
    values = cut_lineage(values.groupBy("value").agg(F.min("kind").alias("kind")))
    done, open_ = None, values
    for turn in count():
        drawn = open_.withColumn("surrogate", _candidate(key, turn))
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("value")) == 1
        drawn = drawn.withColumn("first", first).join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        drawn = drawn.filter("first").select("value", "surrogate")
        drawn = drawn if done is None else drawn.join(done.select("surrogate"), "surrogate", "left_anti").select("value", "surrogate")
        done = cut_lineage(drawn if done is None else done.union(drawn))
        open_ = cut_lineage(values.join(done, "value", "left_anti"))
        if open_.isEmpty():
            return done


def pseudonymize(docs: DataFrame, secret_key: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the personal data in ``text`` and add ``n_replaced``, the number of places.

    Names that follow a title anywhere in a text are replaced wherever they stand in it.
    Null and empty texts stay as they are. All other columns stay.
    """
    marked = docs.drop("n_replaced").withColumn("_mark", F.xxhash64(text))
    found = marked.select(F.col(key).alias("_key"), F.col("_mark").alias("_text"), personal_values(F.col(text)).alias("found"))
    found = cut_lineage(found.filter(F.size("found") > 0).distinct())
    values = found.select("_key", "_text", F.inline("found"))
    known = surrogates(values.select("value", "kind"), secret_key)
    known = values.select("_key", "_text", "value").distinct().join(known, "value")
    # Longer values first: one may begin with another.
    pairs = F.sort_array(F.collect_list(F.struct(F.length("value").alias("size"), "value", "surrogate")), asc=False)
    by_text = bounded(cut_lineage(known.groupBy("_key", "_text").agg(pairs.alias("_pairs"))))

    joined = marked.join(by_text, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_mark") == F.col("_text")), "left")
    quoted = F.transform("_pairs", lambda p: F.concat(F.lit("\\Q"), p["value"], F.lit("\\E")))
    pattern = F.concat(F.lit(f"{_EDGE}(?:"), F.array_join(quoted, "|"), F.lit(f"){_END}"))
    joined = joined.withColumns(
        {
            "_parts": F.when(F.col("_pairs").isNotNull(), F.split(text, pattern, -1)),
            "_hits": F.when(F.col("_pairs").isNotNull(), F.regexp_extract_all(text, pattern, F.lit(0))),
            "_map": F.map_from_arrays("_pairs.value", "_pairs.surrogate"),
        }
    )
    new = F.transform("_hits", lambda hit: F.try_element_at("_map", hit))
    replaced = F.array_join(F.zip_with("_parts", new, lambda part, hit: F.concat(part, F.coalesce(hit, F.lit("")))), "")
    joined = joined.withColumns({text: F.coalesce(replaced, text), "n_replaced": F.coalesce(F.size("_hits"), F.lit(0))})
    return joined.select([c for c in docs.columns if c != "n_replaced"] + ["n_replaced"])


