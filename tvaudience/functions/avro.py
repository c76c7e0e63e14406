"""Framed Avro values as Spark column expressions.

A framed value is one magic byte ``0x00``, a 4-byte big-endian schema id and
the Avro binary body of a flat record.  The records used here have strings and
longs, either plain or nullable (a union of null and the type).  Strings are a zigzag varint byte length followed by UTF-8 bytes; a
union is a zigzag varint branch index followed by the branch value.

Everything is built from built-in functions (``hex``, ``conv``, ``substr``,
``unhex``, bit shifts) so that encoding and decoding stay inside whole-stage
code generation, with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULLABLE_STRING = "nullable_string"
STRING = "string"
LONG = "long"
NULLABLE_LONG = "nullable_long"
FIELD_KINDS = (NULLABLE_STRING, STRING, LONG, NULLABLE_LONG)
_NULLABLE = (NULLABLE_STRING, NULLABLE_LONG)

# Varint limits of the Avro spec: an int takes at most 5 bytes, a long 10.
INT_VARINT_BYTES = 5
LONG_VARINT_BYTES = 10

# Frame check outcomes, in the order the checks run.
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"


@dataclass(frozen=True)
class AvroField:
    """One field of a flat Avro record: the column name used in Spark and its kind."""

    column: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in FIELD_KINDS:
            raise ValueError(f"unsupported Avro field kind {self.kind!r}")


def frame_header(schema_id: int) -> Column:
    """The five header bytes: magic ``0x00`` then the schema id, big-endian."""
    if not 0 <= schema_id < 2**31:
        raise ValueError(f"schema id out of range: {schema_id}")
    return F.lit(bytearray(b"\x00" + schema_id.to_bytes(4, "big")))


def _byte(value: Column) -> Column:
    """A one-byte binary from an int in 0..255."""
    return F.unhex(F.lpad(F.hex(value), 2, "0"))


def zigzag(value: Column) -> Column:
    """Zigzag-map a signed long so that small magnitudes become small unsigned numbers."""
    v = value.cast("long")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def varint_bytes(unsigned: Column, max_bytes: int = LONG_VARINT_BYTES) -> Column:
    """Little-endian base-128 varint of a long read as unsigned."""
    empty = F.lit(bytearray())
    parts = []
    for k in range(max_bytes):
        rest = F.shiftrightunsigned(unsigned, 7 * k)
        # Shifts by 64 or more wrap on the JVM: past the top bits nothing follows.
        more = F.shiftrightunsigned(unsigned, 7 * (k + 1)) != 0 if 7 * (k + 1) < 64 else F.lit(False)
        group = rest.bitwiseAND(127).bitwiseOR(F.when(more, 128).otherwise(0))
        piece = _byte(group)
        parts.append(piece if k == 0 else F.when(rest != 0, piece).otherwise(empty))
    return F.concat(*parts)


def _length_bytes(length: Column) -> Column:
    """The zigzag varint of a length, as :func:`varint_bytes` has it, naming the length few times.

    The JVM compiles only small methods, and a record's fields share one: with a
    branch for each byte, every row would be interpreted, ten times slower.
    """
    n = F.shiftleft(length, 1)
    one_byte = F.lit(bytearray(range(128))).substr(n + 1, F.lit(1))
    # Longer ones as bits: groups of seven, lowest first, each marked as followed by another, up to the last in use.
    bits = F.lpad(F.bin(F.shiftleft(length.cast("long"), 1)), 7 * INT_VARINT_BYTES, "0")
    groups = F.regexp_replace(bits, "(.{7})(.{7})(.{7})(.{7})(.{7})", "1$51$41$31$21$1")
    used = F.regexp_replace(F.regexp_replace(groups, "(10{7})+$", ""), "1(.{7})$", "0$1")
    return F.when(length < 64, one_byte).otherwise(F.unhex(F.conv(used, 2, 16)))


def encode_string(value: Column) -> Column:
    """Avro ``string``: varint byte length, then UTF-8 bytes."""
    utf8 = F.encode(value, "UTF-8")
    return F.concat(_length_bytes(F.octet_length(utf8)), utf8)


def encode_nullable_string(value: Column) -> Column:
    """Avro union ``["null", "string"]``: branch 0 for null, branch 1 then the string."""
    return F.when(value.isNull(), F.lit(bytearray(b"\x00"))).otherwise(
        F.concat(F.lit(bytearray(b"\x02")), encode_string(value))
    )


def encode_long(value: Column) -> Column:
    """Avro ``long``: zigzag varint."""
    return varint_bytes(zigzag(value), LONG_VARINT_BYTES)


def encode_nullable_long(value: Column) -> Column:
    """Avro union ``["null", "long"]``."""
    return F.when(value.isNull(), F.lit(bytearray(b"\x00"))).otherwise(F.concat(F.lit(bytearray(b"\x02")), encode_long(value)))


_ENCODERS = {
    NULLABLE_STRING: encode_nullable_string,
    STRING: encode_string,
    LONG: encode_long,
    NULLABLE_LONG: encode_nullable_long,
}


def encode_record(fields: Sequence[AvroField], values: Sequence[Column]) -> Column:
    """Avro binary body of a flat record: the field encodings in schema order."""
    if len(fields) != len(values):
        raise ValueError("one value per field is required")
    return F.concat(*[_ENCODERS[f.kind](v) for f, v in zip(fields, values)])


def encode_frame(schema_id: int, fields: Sequence[AvroField], values: Sequence[Column]) -> Column:
    """A framed Avro value: header then body."""
    return F.concat(frame_header(schema_id), encode_record(fields, values))


# ---------------------------------------------------------------- decoding


def bind_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The columns come out of a one-row generator, so the optimizer cannot copy
    their expressions into pushed-down filters or merged projections.  Staged
    decoders rely on this to keep each stage's expressions small.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def _byte_at(latin: Column, size: Column, position: Column) -> Column:
    """Unsigned byte at a 1-based position, or null past the end.

    ``latin`` is the value decoded as ISO-8859-1, where every byte is one
    character whose code point is the byte, so ``ascii`` reads it directly.
    """
    return F.when(position <= size, F.ascii(latin.substr(position, F.lit(1))).cast("long"))


def _varint(first: Column, latin: Column, size: Column, position: Column, max_bytes: int) -> tuple[Column, Column]:
    """(raw, size) of the varint at ``position`` whose first byte is ``first``.

    One-byte varints (values below 64 after zigzag) take the first branch;
    later bytes are read only for longer varints.  Both are null when the
    varint is cut short or longer than ``max_bytes``.
    """
    raw_case = F.when(first.isNull(), F.lit(None)).when(first < 128, first)
    size_case = F.when(first.isNull(), F.lit(None)).when(first < 128, F.lit(1))
    acc = first.bitwiseAND(127)
    for k in range(1, max_bytes):
        b = _byte_at(latin, size, position + k)
        raw_case = raw_case.when(b.isNull(), F.lit(None)).when(b < 128, acc.bitwiseOR(F.shiftleft(b, 7 * k)))
        size_case = size_case.when(b.isNull(), F.lit(None)).when(b < 128, F.lit(k + 1))
        acc = acc.bitwiseOR(F.shiftleft(b.bitwiseAND(127), 7 * k))
    return raw_case.cast("long"), size_case.cast("int")


def _unzigzag(raw: Column) -> Column:
    return F.shiftrightunsigned(raw, 1).bitwiseXOR(-raw.bitwiseAND(1))


def decode_frames(
    df: DataFrame,
    fields: Sequence[AvroField],
    accepted_ids: Sequence[int],
    value: str = "value",
    schema_id: str = "schema_id",
    error: str = "frame_error",
) -> DataFrame:
    """Decode a framed Avro binary column into typed columns.

    Adds ``schema_id`` (bytes 1-4, null for values shorter than 5 bytes), one
    column per field, and ``error``: null when the value is null or decodes,
    else the first failing check among ``short_frame``, ``bad_magic``,
    ``unknown_schema`` (id not in ``accepted_ids``) and ``bad_body`` (the bytes
    after the header do not start with a complete body; trailing bytes are
    allowed; strings must be valid UTF-8).  Field columns are null unless the
    value decodes.

    The body is read field by field, each step bound as columns of its own so
    that no expression is repeated: the union branch and the first length
    byte, then the varint, then the string, then the next position.
    """
    ids = sorted({int(i) for i in accepted_ids})
    v = F.col(value)
    out = bind_columns(df, {"__lat": F.decode(v, "ISO-8859-1"), "__n": F.octet_length(v)})
    lat, n = F.col("__lat"), F.col("__n")
    id_bytes = v.substr(2, 4)
    sid = F.when(n < 5, F.lit(None))
    for i in ids:
        sid = sid.when(id_bytes == F.lit(bytearray(i.to_bytes(4, "big"))), F.lit(i))
    computed = F.lit(0).cast("long")
    for k in range(4):
        computed = computed.bitwiseOR(F.shiftleft(_byte_at(lat, n, F.lit(2 + k)), 8 * (3 - k)))
    # An id is four signed bytes, so the upper half of the unsigned range is negative.
    sid = sid.otherwise(F.when(computed < 1 << 31, computed).otherwise(computed - (1 << 32))).cast("int")
    magic_ok = v.substr(1, 1) == F.lit(bytearray(b"\x00"))
    known_now = sid.isin(ids) if ids else F.lit(False)
    out = bind_columns(
        out, {"__sid": sid, "__magic": magic_ok, "__p0": F.when((n >= 5) & magic_ok & known_now, F.lit(6))}
    )
    known = F.col("__sid").isin(ids) if ids else F.lit(False)
    temps = ["__lat", "__n", "__sid", "__magic", "__p0"]
    for i, field in enumerate(fields):
        p = F.col(f"__p{i}")
        lead = 1 if field.kind in _NULLABLE else 0
        names = {k: f"__{k}{i}" for k in ("u", "b", "r", "z", "len", "st", "t", "f")}
        value_col, next_col = names["f"], f"__p{i + 1}"
        temps += list(names.values()) + [next_col]
        at = p + lead
        stage = {names["b"]: _byte_at(lat, n, at)}
        if field.kind in _NULLABLE:
            branch = v.substr(p, F.lit(1))
            stage[names["u"]] = (
                F.when(branch == F.lit(bytearray(b"\x02")), F.lit(1))
                .when(branch == F.lit(bytearray(b"\x00")), F.lit(0))
                .otherwise(F.lit(-1))
            )
        out = bind_columns(out, stage)
        max_bytes = LONG_VARINT_BYTES if field.kind in (LONG, NULLABLE_LONG) else INT_VARINT_BYTES
        raw, size = _varint(F.col(names["b"]), lat, n, at, max_bytes)
        if field.kind == LONG:
            out = bind_columns(out, {value_col: _unzigzag(raw), next_col: (at + size).cast("int")})
            continue
        if field.kind == NULLABLE_LONG:
            union = F.col(names["u"])
            end = F.when(union == 0, p + 1).when(union == 1, at + size)
            out = bind_columns(out, {value_col: F.when(union == 1, _unzigzag(raw)), next_col: end.cast("int")})
            continue
        out = bind_columns(out, {names["len"]: _unzigzag(raw), names["st"]: (at + size).cast("int")})
        length, start = F.col(names["len"]), F.col(names["st"])
        complete = (length >= 0) & (length <= n - start + 1)
        if field.kind == NULLABLE_STRING:
            complete = complete & (F.col(names["u"]) == 1)
        out = bind_columns(out, {names["t"]: F.when(complete, v.substr(start, length.try_cast("int")).cast("string"))})
        text = F.col(names["t"])
        good = F.is_valid_utf8(text)
        end = F.when(good, start + length)
        if field.kind == NULLABLE_STRING:
            end = F.when(F.col(names["u"]) == 0, p + 1).otherwise(end)
        out = bind_columns(out, {value_col: F.when(good, text), next_col: end.try_cast("int")})
    body_ok = F.col(f"__p{len(fields)}").isNotNull()
    reason = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(n < 5, F.lit(SHORT_FRAME))
        .when(~F.col("__magic"), F.lit(BAD_MAGIC))
        .when(~known, F.lit(UNKNOWN_SCHEMA))
        .when(~body_ok, F.lit(BAD_BODY))
    )
    cols = {schema_id: F.col("__sid"), error: reason}
    for i, field in enumerate(fields):
        cols[field.column] = F.when(body_ok, F.col(f"__f{i}"))
    return out.withColumns(cols).drop(*[c for c in temps if c in out.columns])
