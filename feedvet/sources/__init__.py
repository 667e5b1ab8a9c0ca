"""Sources: line frames from text files or stored line tables, and run documents."""

from feedvet.sources.documents import (
    KIND_CONTRACT,
    KIND_RECORD,
    OutputRecord,
    RecordField,
    contract_document,
    output_record,
    parse_json_text,
    read_contracts,
    read_document,
)
from feedvet.sources.lines import (
    LINE_COLUMNS,
    read_feed,
    read_lines,
    read_placed_lines,
    table_path,
    with_source_file,
)

__all__ = [
    "KIND_CONTRACT",
    "KIND_RECORD",
    "LINE_COLUMNS",
    "OutputRecord",
    "RecordField",
    "contract_document",
    "output_record",
    "parse_json_text",
    "read_contracts",
    "read_document",
    "read_feed",
    "read_lines",
    "read_placed_lines",
    "table_path",
    "with_source_file",
]
