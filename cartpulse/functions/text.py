"""Text handling: Unicode stripping, CSV splitting, strict number parsing, UTC text.

Every function returns a ``Column`` built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: TAB, LF, VT, FF, CR, SPACE,
# NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD .. HAIR SPACE (U+2000-U+200A),
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL
# SPACE and IDEOGRAPHIC SPACE.  Spark's plain trim() only removes U+0020.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# One CSV field after its leading comma: either a double-quoted run ("" stands for ")
# with whatever follows it, or text up to the next comma.  The line is matched with a comma put in front, so
# every match is non-empty and an empty first or last field is still found.  The
# quoted run is written as runs of non-quotes between doubled quotes, which Java's
# engine matches iteratively; an alternation inside the repetition would recurse once
# per character and overflow the stack on long fields.
_CSV_FIELD = r',("[^"]*(?:""[^"]*)*"[^,]*|[^,]*)'
# The same for replaying a line, where an unclosed quote runs to the end of the line; then a
# quoted field's text between its quotes and the text after them.
_REPLAYED_FIELD = r',("[^"]*(?:""[^"]*)*(?:"[^,]*|\z)|[^",][^,]*|)'
_QUOTED_START = r'(?s)^"([^"]*(?:""[^"]*)*)(?:"(.*))?\z'
_WHOLLY_QUOTED = r'^"[^"]*(?:""[^"]*)*"\z'

# Number grammars; \z is the very end of the text (Java's $ would also match before a
# final line break).
_INT_TEXT = r"^[+-]?[0-9]+\z"
_FLOAT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode White_Space characters from both ends (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def blank_to(c: Column | str, default: str) -> Column:
    """Replace NULL or the empty string with ``default``."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into its fields, honoring double-quote quoting.

    A field wholly in double quotes is unquoted and may hold commas; ``""`` inside it
    stands for one quote.  Any other field keeps its text and quotes as they are, also
    ``"ab"c``, whose quoted commas do not split.  A blank line has no fields (an empty array); NULL gives NULL.
    """
    line = _col(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda x: F.when(
            x.rlike(_WHOLLY_QUOTED),
            F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )
    # Lines without a double quote split at every comma, which is much cheaper.
    plain = F.split(line, ",", -1)
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(F.instr(line, '"') == 0, plain)
        .otherwise(unquoted)
    )


def unquoted_line(line: Column | str) -> Column:
    """A CSV line with its fields joined again by commas and no quoting.

    A double quote that opens a field quotes up to the next single one, or to the end of
    the line; both go, ``""`` between them stands for one, and text after the closing
    quote stays (``"ab"c`` gives ``abc``).  Quotes elsewhere are ordinary text.
    """
    line = _col(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_REPLAYED_FIELD), 1)
    plain = F.transform(
        fields,
        lambda x: F.when(
            x.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(x, _QUOTED_START, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(x, _QUOTED_START, 2),
            ),
        ).otherwise(x),
    )
    return F.when(F.instr(line, '"') == 0, line).otherwise(F.array_join(plain, ","))


def csv_field_count(line: Column | str) -> Column:
    """Number of CSV fields of a line: 0 for a blank line; a quoted comma does not split."""
    return F.size(csv_fields(line))


def plain_fields(line: Column | str) -> Column:
    """Split at every comma; double quotes are ordinary characters."""
    return F.split(_col(line), ",", -1)


def parse_int(text: Column | str) -> Column:
    """An optional sign and decimal digits within 32 bits, else NULL ('1.0', ' 3' give NULL).

    Spark's own cast also trims white space and accepts a fractional part, so the text
    is checked against the grammar first; the cast then only rejects overflow.
    """
    text = _col(text)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def parse_float(text: Column | str) -> Column:
    """The nearest 32-bit float of a decimal number, surrounding spaces allowed, else NULL.

    The grammar check keeps out what the cast would also accept: NaN, Infinity,
    hexadecimal and the f/d suffixes.
    """
    text = _col(text)
    return F.when(text.rlike(_FLOAT_TEXT), text.try_cast("float"))


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    wall = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall, fmt)
