"""String normalization and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Valid email format: case-insensitive, allows Unicode letters and digits, requires exactly one dot in the domain.
EMAIL_PATTERN = r"(?iu)\A[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[a-z]{2,}\n?\z"

_UNCASED = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def strip_text(text: Column) -> Column:
    """Strip all leading and trailing whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Convert to title case with every uncased character as a word boundary: ``o'vel-3rd`` becomes ``O'Vel-3Rd``.

    ``initcap`` splits words only on spaces, so a temporary space is inserted after each uncased character.
    Single ASCII words, by far the most common input, use a fast path.
    """
    capitalized = F.concat(
        F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2)))
    )
    spaced = F.regexp_replace(text, _UNCASED, "$1 ")
    title_cased = F.regexp_replace(F.initcap(spaced), f"{_UNCASED} ", "$1")
    return F.when(text.rlike(r"\A[A-Za-z]*+\z"), capitalized).otherwise(title_cased)


def null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since names from file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
