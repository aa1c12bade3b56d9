"""Column expressions for cleaning, parsing and hashing search terms, locations and posting text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Keywords that mark a posting as remote.
REMOTE_KEYWORDS = ("remote", "hybrid", "work from home")

# Placeholder for a missing contract type or region.
MISSING_LABEL = "n/a"

# A word is a run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def clean_title(title: Column | str) -> Column:
    """Strip trailing whitespace from a search term. Leading and inner spaces are part of the term."""
    return F.rtrim(title, F.lit(WHITE_SPACE))


def clean_country(country: Column | str) -> Column:
    """Strip leading and trailing whitespace from a country code."""
    return F.trim(country, F.lit(WHITE_SPACE))


def landing_file_name(title: Column | str, country: Column | str) -> Column:
    """Build ``<title without spaces>_<country>.json`` from a cleaned title and country."""
    return F.concat(F.replace(title, F.lit(" ")), F.lit("_"), country, F.lit(".json"))


def extract_city(location: Column | str = "location") -> Column:
    """Return the text before the first comma, trimmed of spaces."""
    return F.trim(F.substring_index(location, ",", 1))


def extract_region(location: Column | str = "location") -> Column:
    """Return the second comma-separated field, trimmed of spaces, or an empty string if there is no comma."""
    return F.trim(F.split_part(location, F.lit(","), F.lit(2)))


def fill_missing_label(label: Column | str) -> Column:
    """Replace a null label with ``n/a``. Empty strings are left unchanged."""
    return F.coalesce(label, F.lit(MISSING_LABEL))


def mentions_remote_work(description: Column | str = "description") -> Column:
    """Return whether the text contains a remote-work keyword, ignoring case. Null input returns null."""
    # Substring searches are several times faster than a regex, which is only needed for the dotted and dotless i.
    lowered = F.lower(description)
    matches_unicode_hybrid = lowered.contains("hybr") & F.rlike(
        description, F.lit("(?iu)hybrid")
    )
    return reduce(or_, map(lowered.contains, REMOTE_KEYWORDS)) | matches_unicode_hybrid


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def digest(text: Column | str) -> Column:
    """Return a 16-byte truncated SHA-256 hash to shuffle in place of the full text. Null input returns null.

    The probability of any collision among 1e12 distinct texts is about 1e-15.
    """
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_hash(*columns: Column | str) -> Column:
    """Hash several columns, preserving column boundaries and distinguishing nulls from empty strings."""
    return digest(F.to_json(F.struct(*columns)))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
