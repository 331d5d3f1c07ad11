"""Read dates typed as free text in several layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth-date layouts accepted in student records: a shape check (anchored, ASCII digits and letters)
# and the Spark datetime pattern that reads it. Month abbreviations are English, any letter case.
DOB_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "y-M-d"),          # 1999-05-10, 1999-5-1
    (r"^[A-Za-z]{3}-[0-9]{1,2}-[0-9]{4}$", "MMM-d-yyyy"),    # May-10-1999, may-1-1999
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),       # 05/10/1999, 5/1/1999
)


def parse_date(text: Column | str, layouts=DOB_LAYOUTS) -> Column:
    """The date that ``text`` names in the first matching layout, else NULL.

    The shape check comes first because the datetime parser alone is too lenient about digit
    counts; ``try_to_date`` then rejects dates that do not exist, such as February 30. Surrounding
    white space, other abbreviations and two-digit years give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, pattern))
                        for shape, pattern in layouts])
