"""Text column expressions: tokenization, match keys, sort keys and labels."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[\p{L}\p{N}]+"
NUMBER_WIDTH = 20

# Translation table from accented Latin letters to their unaccented equivalents.
_ACCENTED = "".join(map(chr, range(0xC0, 0x250)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null input yields an empty array.

    Accents are preserved. No stemming, normalization or stop word removal is applied.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(as_column(text), F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def match_key(text: ColumnOrName) -> Column:
    """Normalize a code or username for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(as_column(text)))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase a name and strip its accents, spaces and punctuation, leaving only letters and digits."""
    return F.translate(F.array_join(words(text), ""), _ACCENTED, _UNACCENTED)


def natural_sort_key(text: ColumnOrName) -> Column:
    """Return a case-insensitive sort key that orders numbers by value, so ``OC-9`` precedes ``OC-10``.

    Digit sequences are left-padded with zeros to 20 characters; longer ones are unchanged.
    """

    def pad_number(token: Column) -> Column:
        is_short_number = F.ascii(token).between(ord("0"), ord("9")) & (
            F.length(token) < NUMBER_WIDTH
        )
        return F.when(is_short_number, F.lpad(token, NUMBER_WIDTH, "0")).otherwise(
            token
        )

    tokens = F.regexp_extract_all(F.lower(as_column(text)), F.lit("[0-9]+|[^0-9]+"), 0)
    return F.array_join(F.transform(tokens, pad_number), "")


def label(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, treating nulls as empty strings."""
    return F.concat_ws("", *(F.lit(part) for part in parts))


def search_text(*columns: ColumnOrName) -> Column:
    """Concatenate columns with single spaces. Nulls become empty strings and keep their separators."""
    return F.array_join(
        F.array(*(as_column(column).cast("string") for column in columns)), " ", ""
    )


def format_tagged_id(id_column: ColumnOrName, id_type: str) -> Column:
    """An id with the query string that tells the portal which screen opens it: ``123?type=order``."""
    return label(as_column(id_column), f"?type={id_type}")


def parse_tagged_id(tagged_id: ColumnOrName) -> Column:
    """Extract the numeric id from a tagged id."""
    return F.substring_index(as_column(tagged_id), "?", 1).cast("bigint")
