"""Text expressions: edge trimming, accent folding, normalisation, encoding repair, slugs.

All functions return Spark ``Column`` expressions that run inside the JVM.  Accent folding
uses the ICU normaliser that ships with Spark (``com.ibm.icu.text.Normalizer``) through the
``reflect`` SQL function, so no Python worker is involved; ASCII-only values skip it.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's (?U)\s plus the
# information separators U+001C..U+001F.
WHITE_SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
EDGE_SPACE = rf"(?U)^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
SPACE_RUN = rf"(?U){WHITE_SPACE_CLASS}+"

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


@lru_cache(maxsize=1)
def combining_marks() -> str:
    """Every code point with a non-zero canonical combining class, as one string.

    Built from the running Python's ``unicodedata`` so that the deleted set is exactly the
    one ``unicodedata.combining`` reports.  ``translate`` deletes them through a hash
    lookup per character, far cheaper than a regex class of this size.
    """
    return "".join(
        chr(cp)
        for cp in range(0x110000)
        if not 0xD800 <= cp < 0xE000 and unicodedata.combining(chr(cp))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii(c: Column | str) -> Column:
    """True when every character is ASCII (one UTF-8 byte per character)."""
    c = _col(c)
    return F.octet_length(c) == F.char_length(c)


def strip_edges(c: Column | str) -> Column:
    """Remove Unicode white space at both ends, keeping inner spacing."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def collapse_spaces(c: Column | str) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(_col(c), SPACE_RUN, " ")


def nfkd(c: Column | str) -> Column:
    """Unicode compatibility decomposition (NFKD), computed by ICU inside the JVM."""
    c = _col(c)
    # ``reflect`` is nondeterministic to Spark, so the optimiser may evaluate it outside
    # the guarding CASE; the argument itself is therefore never null.
    call = F.reflect(
        F.lit(_ICU_NORMALIZER), F.lit("decompose"), F.coalesce(c, F.lit("")), F.lit(True)
    )
    return F.when(c.isNotNull(), call)


def fold_accents(c: Column | str) -> Column:
    """NFKD, then delete every combining mark; case and spacing are untouched.

    ``'São'`` gives ``'Sao'``, a no-break space gives a space and ASCII text is returned
    as it is without calling the normaliser.  Null stays null.  Compute it in a projection
    rather than inside a grouping key, where Spark would call the normaliser for every row.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_ascii(c), c)
        .otherwise(F.translate(nfkd(c), combining_marks(), ""))
    )


def normalize_text(c: Column | str) -> Column:
    """Trim edge white space, upper-case (full Unicode rules), then fold accents.

    The order matters and is kept on purpose: a character whose decomposition is a
    lower-case letter stays lower case (``'º'`` gives ``'o'``).
    """
    return fold_accents(F.upper(strip_edges(c)))


def repair_mojibake(c: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1.

    A value changes only when all of its characters are in U+0000..U+00FF and the bytes
    they stand for form valid UTF-8; otherwise the value is returned unchanged.
    """
    c = _col(c)
    latin1_only = c.rlike(r"^[\x{0}-\x{FF}]*\z")
    repaired = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(latin1_only, F.coalesce(repaired, c)).otherwise(c)


def contains_literal(haystack: Column | str, needle: Column | str) -> Column:
    """Case-sensitive substring test with no word boundaries."""
    return F.instr(_col(haystack), _col(needle)) > 0


def quote_regex_literal(c: Column | str) -> Column:
    """Java regex that matches the column's text literally (``\\Q...\\E`` with ``\\E`` escaped)."""
    escaped = F.replace(_col(c), F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(F.lit("\\Q"), escaped, F.lit("\\E"))


def word_bounded_pattern(pattern: Column | str) -> Column:
    """The rule pattern between Unicode word boundaries, inserted as is (not grouped)."""
    return F.concat(F.lit("(?U)\\b"), _col(pattern), F.lit("\\b"))


def remove_whole_word(text: Column | str, word: Column | str) -> Column:
    """Delete every occurrence of ``word``, taken literally, bounded by word boundaries."""
    pattern = F.concat(F.lit("(?U)\\b"), quote_regex_literal(word), F.lit("\\b"))
    return F.regexp_replace(_col(text), pattern, F.lit(""))


# --- header names (metadata handled on the driver, one string per column) -------------

def fold_accents_py(value: str) -> str:
    """Python twin of :func:`fold_accents` for column names and other metadata."""
    return "".join(
        ch for ch in unicodedata.normalize("NFKD", value) if not unicodedata.combining(ch)
    )


def bronze_column_name(raw: str) -> str:
    """Tidied Bronze name: edge space removed, lower-cased, each space turned into ``_``."""
    return raw.strip().lower().replace(" ", "_")


# Source header spellings (after tidying, upper-casing, accent folding and dot removal)
# and the canonical Silver names they are renamed to.
CANONICAL_RENAMES = {
    "UF": "uf",
    "MUNICIPIO": "municipio",
    "MARCA_MODELO": "marca_modelo",
    "ANO_FABRICACAO_VEICULO_CRV": "ano_fabricacao",
    "QTD_VEICULOS": "quantidade_veiculos",
}


def canonical_column_name(bronze_name: str) -> str:
    """Canonical Silver name of a tidied Bronze column name."""
    name = fold_accents_py(bronze_name.strip().upper()).replace(".", "")
    return CANONICAL_RENAMES.get(name, name)
