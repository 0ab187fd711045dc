"""The one CSV dialect in which deliveries are read and results exported.

UTF-8 with a header line, as spreadsheets write it: fields are quoted where needed,
a quote inside a field is doubled, a backslash is an ordinary character.  NULL is
an empty field and empty text is ``""``.  White space, line breaks and the
microseconds of timestamps survive.  Only in files whose own lines end in CR LF
does a CR LF inside a field become LF, because the parser unifies them.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WRITE_OPTIONS = _DIALECT | {
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_options(schema: StructType) -> dict:
    """Options to read files of ``schema``; malformed records are errors.

    The parser turns an empty field into ``nullValue`` and a quoted one into
    ``emptyValue``, so the two must differ; the first is text no file holds.
    Only tables with text can have line breaks inside a record.  Files of the
    others stay splittable.
    """
    has_text = any(isinstance(f.dataType, StringType) for f in schema)
    return _DIALECT | {"nullValue": "\0null\0", "emptyValue": "", "multiLine": has_text, "mode": "FAILFAST"}
