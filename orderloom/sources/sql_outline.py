"""What a dump holds besides its rows: table definitions, schema changes, and stretches that load nothing.

Every statement is either understood, known to load nothing, or refused.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from orderloom.sources.sql_values import DumpError, loaded_type

# These patterns read alike in Python and Java.
_NAME = r"(?:`(?:[^`]|``)++`|[^\s`'\"(),.;]++)"
_TABLE = rf"(?:({_NAME})\s*+\.\s*+)?({_NAME})"
INSERT_HEAD = rf"(?i)\A\s*+INSERT\s++INTO\s++{_TABLE}\s*+(\((?:\s*+{_NAME}\s*+,?)++\))?\s*+VALUES?\s*+"

_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
_COMMENT = r"/\*(?!!\d*\s*(?i:INSERT|REPLACE)\b).*?\*/|(?:--(?=\s)|#)[^\n]*"
_TOKEN = re.compile(rf"""(?s)({_COMMENT})|{_QUOTED}|\w+|\s+|(?!/\*)[^'"`]""")
_ROUTINE = r"(?:/\*!\d+\s*)?CREATE\b[^(]*?\b(?:TRIGGER|PROCEDURE|FUNCTION|EVENT)\b"
_LOADS_NOTHING = (
    r"(?:SET|DROP|LOCK|UNLOCK|START\s+TRANSACTION|BEGIN|COMMIT)\b"
    r"|(?:CREATE|ALTER)\s++(?!(?:\w+\s+){0,3}TABLE\b)"
    rf"|ALTER\s+TABLE\s+{_TABLE}\s+(?:DIS|EN)ABLE\s+KEYS$"
)
_CONSTRAINT = (
    r"(?:PRIMARY|UNIQUE|FOREIGN|FULLTEXT|SPATIAL|KEY|INDEX|CONSTRAINT|CHECK)\b"
)

ROWS = "rows"
IGNORED = "ignored"
MISPLACED = "misplaced"


class DumpColumn(NamedTuple):
    """``optional`` says that an INSERT may leave the column out, because it is then null."""

    name: str
    sql_type: str
    optional: bool


class DumpTable(NamedTuple):
    schema: str | None
    name: str
    columns: list[DumpColumn]


class Section(NamedTuple):
    """What the INSERT lines from a place onwards are, and in which schema."""

    place: object
    kind: str
    schema: str | None


class Outline:
    """Reads a dump's lines in order, without those that hold rows. It keeps ``tables`` and ``sections`` only.

    A table is named ``<schema>.<table>``, or just ``<table>`` where the dump names no schema.
    """

    def __init__(self, lines: Iterable[tuple[object, str]]):
        self.tables: dict[str, DumpTable] = {}
        self.sections = [Section(None, ROWS, None)]
        self._schema = None
        self._delimiter = ";"
        self._statement = ""
        self._unread = ""
        for place, line in lines:
            if changed := re.fullmatch(r"(?i)\s*DELIMITER\s+(\S+)\s*", line):
                self._require_finished()
                self._delimiter = changed[1]
            else:
                self._read(line)
            if (self._kind(), self._schema) != self.sections[-1][1:]:
                self.sections.append(Section(place, self._kind(), self._schema))
        self._require_finished()
        if not self.tables:
            raise DumpError("The dump declares no table")

    def target_of(self, head: str, section: Section) -> tuple[str, list[str]]:
        """The table that an INSERT with this opening fills, and its columns in the order of the values."""
        if section.kind == MISPLACED:
            raise DumpError(
                f"The statement before {head.strip()!r} is cut off or malformed"
            )
        schema, table, listed = re.match(INSERT_HEAD, head).groups()
        name = _full_name(_unquoted(schema) or section.schema, _unquoted(table))
        if name not in self.tables:
            raise DumpError(f"The dump has rows for the undeclared table {name}")
        declared = {column.name.lower(): column for column in self.tables[name].columns}
        given = (
            [_unquoted(column).lower() for column in re.findall(_NAME, listed)]
            if listed
            else list(declared)
        )
        required = {key for key, column in declared.items() if not column.optional}
        if (
            len(set(given)) < len(given)
            or not required <= set(given) <= declared.keys()
        ):
            raise DumpError(f"The columns {listed} do not fit table {name}")
        return name, [declared[key].name for key in given]

    def _read(self, line: str) -> None:
        text, at = f"{self._unread}{line}\n", 0
        while token := _TOKEN.match(text, at):
            if text.startswith(self._delimiter, at):
                self._take(self._statement.strip())
                self._statement, at = "", at + len(self._delimiter)
            else:
                self._statement += " " if token[1] else token[0]
                at = token.end()
        self._statement, self._unread = self._statement.lstrip(), text[at:]
        # Rows that are no whole line are refused at once, before any number of further lines is gathered.
        if re.match(
            r"(?i)(?:/\*!\d*\s*)?(?:INSERT|REPLACE)\b", self._statement or self._unread
        ):
            self._require_finished()

    def _take(self, statement: str) -> None:
        if used := re.fullmatch(rf"(?i)USE\s+({_NAME})", statement):
            self._schema = _unquoted(used[1])
        elif created := re.match(
            rf"(?i)CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?{_TABLE}\s*\(", statement
        ):
            schema = _unquoted(created[1]) or self._schema
            table = _unquoted(created[2])
            if (name := _full_name(schema, table)) in self.tables:
                raise DumpError(f"The dump declares table {name} twice")
            self.tables[name] = DumpTable(
                schema, table, _columns(statement[created.end() :])
            )
        elif statement and not re.match(f"(?i){_LOADS_NOTHING}", statement):
            raise _refusal(statement)

    def _kind(self) -> str:
        in_routine = self._delimiter != ";" and re.match(
            f"(?i){_ROUTINE}", self._statement
        )
        if in_routine or self._unread.startswith("/*"):
            return IGNORED
        return MISPLACED if self._statement or self._unread else ROWS

    def _require_finished(self) -> None:
        if self._statement or self._unread:
            raise _refusal(self._statement + self._unread)


def _columns(definitions: str) -> list[DumpColumn]:
    """The stored columns, from what follows the opening bracket. A dump has no values for generated ones."""
    items, depth = [""], 0
    for token in _TOKEN.finditer(definitions):
        depth += {"(": 1, ")": -1}.get(token[0], 0)
        if depth < 0:
            break
        if depth == 0 and token[0] == ",":
            items.append("")
        else:
            items[-1] += token[0]
    if depth >= 0 or re.search(r"(?i)\bSELECT\b", re.sub(_QUOTED, "", definitions)):
        raise _refusal(definitions)

    columns = []
    for item in (
        item.strip() for item in items if not re.match(rf"(?i)\s*{_CONSTRAINT}", item)
    ):
        if not (
            column := re.match(
                rf"(?is)({_NAME})\s*(\w+(?:\s*\([0-9, ]+\))?(?:\s+unsigned)?)(.*)", item
            )
        ):
            raise _refusal(item)
        sql_type = column[2].lower()
        options = re.sub(_QUOTED, "''", column[3]).upper()
        if not re.search(r"\bAS\s*\(", options):
            loaded_type(sql_type)
            has_own_value = re.search(
                r"NOT\s+NULL|AUTO_INCREMENT|DEFAULT\b(?!\s+NULL)", options
            )
            columns.append(
                DumpColumn(_unquoted(column[1]), sql_type, not has_own_value)
            )
    return columns


def _refusal(statement: str) -> DumpError:
    opening = re.match(r"[^'\n]{0,80}", statement.strip())[0]
    return DumpError(
        f"A statement is cut off or malformed, or of a kind that cannot be loaded: {opening}"
    )


def _unquoted(name: str | None) -> str | None:
    return name[1:-1].replace("``", "`") if name and name.startswith("`") else name


def _full_name(schema: str | None, table: str) -> str:
    return f"{schema}.{table}" if schema else table
