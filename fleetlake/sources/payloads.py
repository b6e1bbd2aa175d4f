"""Landed payloads: hashing, decoding, header mapping and parsing of ``;``-separated text.

A payload is the raw bytes of a download: ``;``-separated text with a header, or a ZIP
archive whose first member is that text.  The only Python step is :func:`payload_lines`, an
Arrow-batched ``mapInArrow`` that unzips and decodes each payload and streams its lines out
(UTF-8 when valid, else Latin-1; a byte-order mark dropped; CRLF or LF ends a line).
Everything after that — splitting fields with ``"`` quoting, null tokens, header mapping,
padding, rejection of malformed files — is Spark SQL over line rows.

Hashing never decodes: the change detector fingerprints the bytes exactly as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import CANONICAL_RENAMES, fold_accents, strip_edges

ZIP_MAGIC = b"PK\x03\x04"
REQUIRED_COLUMNS = ("uf", "municipio", "marca_modelo", "ano_fabricacao", "quantidade_veiculos")

# Cell texts read as missing, matched exactly and case-sensitively (the defaults of the
# pandas CSV reader the source files were designed for).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

LINES_SCHEMA = "file_id long, line_no long, line string"
_LINES_ARROW = pa.schema(
    [("file_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())]
)
_BATCH_LINES, _BATCH_CHARS, _CHUNK_BYTES = 8192, 4 << 20, 1 << 20


def content_hash(payloads: DataFrame, content: str = "content") -> DataFrame:
    """Add ``content_hash`` (lower-case hex MD5 of the raw bytes) and ``bytes``."""
    return payloads.withColumn("content_hash", F.md5(F.col(content))).withColumn(
        "bytes", F.octet_length(F.col(content)).cast("bigint")
    )


def payload_lines(payloads: DataFrame) -> DataFrame:
    """``file_id, line_no, line`` for every line of every payload; line 0 is the header.

    Each payload is decoded on an executor: the first member of a ZIP archive (detected by
    its magic bytes, whatever the declared format), UTF-8 when the bytes are valid UTF-8 and
    Latin-1 otherwise, a leading byte-order mark dropped.  LF or CRLF ends a line and a
    final empty line is no line.  An archive that is damaged or locked has no lines.

    Unpacking and decoding go through the payload in chunks, twice: once to tell the charset
    and once for the lines, which leave in Arrow batches.  So the memory of a task holds the
    payload as it was landed and one batch, however large the text in an archive is.  The task
    function only uses the standard library and pyarrow, so executors need nothing else
    installed.
    """
    zip_magic, chunk_bytes = ZIP_MAGIC, _CHUNK_BYTES
    batch_lines, batch_chars = _BATCH_LINES, _BATCH_CHARS
    schema = _LINES_ARROW

    def open_bytes(data):
        import io as _io
        import zipfile as _zipfile

        if data[:4] != zip_magic:
            return _io.BytesIO(data)
        archive = _zipfile.ZipFile(_io.BytesIO(data))
        names = archive.namelist()
        return archive.open(names[0]) if names else _io.BytesIO()

    def open_text(data):
        import codecs as _codecs
        import io as _io
        import zipfile as _zipfile
        import zlib as _zlib

        decoder, encoding = _codecs.getincrementaldecoder("utf-8")(), "utf-8-sig"
        try:
            with open_bytes(data) as stream:
                more = True
                while more:
                    chunk = stream.read(chunk_bytes)
                    more = bool(chunk)
                    try:
                        if encoding != "latin-1":
                            decoder.decode(chunk, final=not more)
                    except UnicodeDecodeError:
                        encoding = "latin-1"
        except (_zipfile.BadZipFile, _zlib.error, EOFError, RuntimeError):
            return _io.StringIO()  # damaged or locked
        return _io.TextIOWrapper(open_bytes(data), encoding=encoding, newline="\n")

    def decode(batches):
        import pyarrow as _pa

        def batch_of(file_id, end, lines):
            ids = _pa.array([file_id] * len(lines), _pa.int64())
            numbers = _pa.array(range(end - len(lines), end), _pa.int64())
            return _pa.RecordBatch.from_arrays([ids, numbers, _pa.array(lines, _pa.string())], schema=schema)

        for batch in batches:
            for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
                data = content.as_py()
                if data is None:
                    continue
                lines, chars, number = [], 0, 0
                with open_text(data) as text:
                    for number, line in enumerate(text, 1):
                        lines.append(line.removesuffix("\n").removesuffix("\r"))
                        chars += len(line)
                        if len(lines) == batch_lines or chars > batch_chars:
                            yield batch_of(file_id, number, lines)
                            lines, chars = [], 0
                if lines:
                    yield batch_of(file_id, number, lines)

    return payloads.select("file_id", "content").mapInArrow(decode, LINES_SCHEMA)


# --- fields ---------------------------------------------------------------------------------

# One field per match: a separator, then a quoted field (with "" escapes, and any trailing
# text) or a run of non-separators.  The line gets a leading separator so that every match
# consumes one and an empty first field is not skipped.  Possessive quantifiers keep the
# matcher from stacking up a frame per character of a long field.
_FIELD = r';("[^"]*+(?:""[^"]*+)*+"[^;]*+|[^;]*+)'


def raw_fields(line: Column) -> Column:
    """The line split on ``;`` with ``"`` quoting; quotes still on quoted fields."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Strip the surrounding quotes of a quoted field and undo ``""`` escapes."""
    quoted = field.rlike(r'(?s)^".*"\z') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def cell_value(field: Column) -> Column:
    """Field text with null tokens mapped to null; other text unchanged."""
    text = unquote(field)
    return F.when(text.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)


def bronze_name(raw: Column) -> Column:
    """Tidied header: edge space removed, lower-cased, each space turned into ``_``."""
    return F.translate(F.lower(strip_edges(raw)), " ", "_")


def canonical_name(bronze: Column) -> Column:
    """Canonical header: upper-cased, accents folded, dots deleted, source names renamed."""
    base = F.replace(fold_accents(F.upper(bronze)), F.lit("."), F.lit(""))
    mapped = None
    for source, target in CANONICAL_RENAMES.items():
        mapped = (F.when(base == F.lit(source), F.lit(target)) if mapped is None
                  else mapped.when(base == F.lit(source), F.lit(target)))
    return mapped.otherwise(base)


def parsed_lines(payloads: DataFrame) -> DataFrame:
    """Payload lines with ``fields`` (array of raw field texts) and ``n_fields``.

    The header (line 0) is split on every ``;``; data lines respect ``"`` quoting.
    """
    lines = payload_lines(payloads)
    fields = F.when(F.col("line_no") == 0, F.split(F.col("line"), ";", -1)).otherwise(
        raw_fields(F.col("line"))
    )
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def header_mapping(parsed: DataFrame) -> DataFrame:
    """Every header field of each payload: raw, tidied Bronze and canonical Silver name.

    ``parsed`` is the output of :func:`parsed_lines`.
    """
    header = parsed.where(F.col("line_no") == 0)
    fields = header.select("file_id", F.posexplode("fields").alias("position", "raw_name"))
    raw = F.col("raw_name")
    return fields.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        raw.alias("raw_name"),
        bronze_name(raw).alias("bronze_name"),
        canonical_name(bronze_name(raw)).alias("canonical"),
    )


def _header_info(parsed: DataFrame) -> DataFrame:
    """Per file: field count of the header and the position of each required column."""
    header = parsed.where(F.col("line_no") == 0)
    canon = F.transform(F.col("fields"), lambda f: canonical_name(bronze_name(f)))
    info = header.select("file_id", F.col("n_fields").alias("expected"), canon.alias("__names"))
    return info.select(
        "file_id",
        "expected",
        *[F.array_position(F.col("__names"), F.lit(c)).alias(f"__pos_{c}") for c in REQUIRED_COLUMNS],
    )


def _data_cells(parsed: DataFrame, info: DataFrame) -> DataFrame:
    data = parsed.where(F.col("line_no") > 0).join(info, "file_id", "inner")
    cells = [
        F.when(
            F.col(f"__pos_{c}") > 0,
            cell_value(F.try_element_at(F.col("fields"), F.col(f"__pos_{c}").cast("int"))),
        ).alias(c)
        for c in REQUIRED_COLUMNS
    ]
    return data.select("file_id", "line_no", "n_fields", "expected", *cells)


def payload_checks(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per payload: ``missing`` required columns, ``ok``, ``long_lines`` and ``reason``.

    A required column is missing when the header lacks it or it is null in every data line;
    a file without data lines misses all five.  ``reason`` is null for an accepted file.
    """
    info = _header_info(parsed)
    cells = _data_cells(parsed, info)
    per_file = cells.groupBy("file_id").agg(
        F.count(F.when(F.col("n_fields") > F.col("expected"), 1)).alias("long_lines"),
        *[F.count(F.col(c)).alias(f"__n_{c}") for c in REQUIRED_COLUMNS],
    )
    files = files.select("file_id").join(per_file, "file_id", "left")
    missing = F.array_sort(
        F.filter(
            F.array(
                *[
                    F.when(F.coalesce(F.col(f"__n_{c}"), F.lit(0)) == 0, F.lit(c))
                    for c in REQUIRED_COLUMNS
                ]
            ),
            lambda x: x.isNotNull(),
        )
    )
    out = files.select(
        "file_id",
        missing.alias("missing"),
        F.coalesce(F.col("long_lines"), F.lit(0)).cast("bigint").alias("long_lines"),
    )
    out = out.withColumn("ok", F.size("missing") == 0)
    reason = (
        F.when(F.col("long_lines") > 0, F.lit("line with more fields than the header"))
        .when(~F.col("ok"), F.concat(F.lit("required columns missing: "), F.array_join("missing", ", ")))
    )
    return out.withColumn("reason", reason)


def scan_landed_payloads(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rows of every accepted payload: ``file_id, line_no`` and the five required columns.

    Fields keep their text except null tokens; short lines are padded with nulls.  Files
    with a line longer than the header, or missing a required column, give no rows.
    """
    info = _header_info(parsed)
    cells = _data_cells(parsed, info)
    accepted = payload_checks(files, parsed).where(F.col("reason").isNull()).select("file_id")
    return cells.join(accepted, "file_id", "left_semi").select("file_id", "line_no", *REQUIRED_COLUMNS)


def rejected_payloads(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Files that give no rows, with the reason."""
    return payload_checks(files, parsed).where(F.col("reason").isNotNull()).select("file_id", "reason")


# --- raw Bronze -----------------------------------------------------------------------------

def overlong_payloads(parsed: DataFrame) -> DataFrame:
    """Files that raw Bronze cannot hold, with the reason: a line has more fields than the header."""
    header = parsed.where(F.col("line_no") == 0).select("file_id", F.col("n_fields").alias("expected"))
    long = parsed.where(F.col("line_no") > 0).join(header, "file_id").where("n_fields > expected")
    reason = F.lit("line with more fields than the header").alias("reason")
    return long.select("file_id", reason).distinct()


def raw_lines(parsed: DataFrame) -> DataFrame:
    """Every data line with all source columns: ``file_id, line_no, fields``.

    ``fields`` pairs each tidied header name with the line's text, in header order, so a new
    or unexpected column needs no new schema and columns of equal name stay apart.  Null tokens
    and fields missing at the end of a short line are null; all other text is unchanged.  No
    column is required.  Files in :func:`overlong_payloads` give no rows.
    """
    header = parsed.where(F.col("line_no") == 0).select(
        "file_id", F.transform("fields", bronze_name).alias("names")
    )
    lines = parsed.where(F.col("line_no") > 0).join(overlong_payloads(parsed), "file_id", "left_anti")
    named = F.transform(
        F.col("names"),
        lambda name, i: F.struct(name.alias("name"), cell_value(F.get("fields", i)).alias("value")),
    )
    return lines.join(header, "file_id").select("file_id", "line_no", named.alias("fields"))


def raw_columns(raw: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """Raw Bronze lines with the given canonical columns as plain columns, null where absent.

    Header names are mapped once per file (``keys``), as they are the same in all its lines.
    The first header field with the canonical name counts.
    """
    names = raw.groupBy(*keys).agg(F.first(F.transform("fields", lambda f: f["name"])).alias("names"))
    canonical = names.select(*keys, F.transform("names", canonical_name).alias("names"))
    places = canonical.select(
        *keys, *[F.array_position("names", F.lit(c)).cast("int").alias(f"__pos_{c}") for c in columns]
    )
    return raw.join(places, list(keys)).select(
        *[c for c in raw.columns if c != "fields"],
        *[F.get("fields", F.col(f"__pos_{c}") - 1)["value"].alias(c) for c in columns],
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header's: ``long`` or ``short``."""
    info = _header_info(parsed).select("file_id", "expected")
    data = parsed.where(F.col("line_no") > 0).join(info, "file_id", "inner")
    bad = data.where(F.col("n_fields") != F.col("expected"))
    return bad.select(
        "file_id",
        "line_no",
        F.col("n_fields").cast("int").alias("fields"),
        F.col("expected").cast("int").alias("expected"),
        F.when(F.col("n_fields") > F.col("expected"), F.lit("long")).otherwise(F.lit("short")).alias(
            "kind"
        ),
    )


def read_payload_files(spark, paths, dataset: str | None = None) -> DataFrame:
    """Payload files in storage as a landed-files table (``binaryFile`` source).

    Gives ``file_id`` (a stable hash of the path), ``dataset``, ``url`` (the path),
    ``landed_at`` (modification time) and ``content``, ready for :func:`parsed_lines` and
    :func:`content_hash`.  Plain text and ZIP archives are handled alike downstream.
    """
    files = spark.read.format("binaryFile").load(paths)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(dataset).cast("string").alias("dataset"),
        F.col("path").alias("url"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )
