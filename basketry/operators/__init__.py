"""``DataFrame -> DataFrame`` building blocks. Operators start no job unless noted."""
