"""File formats with reader and writer options that preserve values across a round trip."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its writer and reader options."""

    name: str
    writing: Mapping[str, object] = field(default_factory=dict)
    reading: Mapping[str, object] = field(default_factory=dict)

    @property
    def suffix(self) -> str:
        """The conventional file extension for this format."""
        return "txt" if self.name == "text" else self.name


# RFC 4180 quoting with no whitespace trimming. An explicit line separator prevents a carriage
# return inside a value from being treated as the end of the record.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARQUET = FileFormat("parquet")
TEXT = FileFormat("text", reading={"lineSep": "\n"})

# Null is written as an empty field and an empty string as "". Spark's reader only distinguishes
# them when nullValue is non-empty, so use a random sentinel that matches no real value.
CSV = FileFormat(
    "csv",
    writing={**CSV_DIALECT, "header": True, "maxRecordsPerFile": 2_000_000},
    reading={
        **CSV_DIALECT,
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)
