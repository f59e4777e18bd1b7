"""Row-by-row .xlsx parser. Runs on executors and uses only the standard library."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

# Exceptions raised when reading a truncated, encrypted or non-XLSX file.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
)

_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
# IDs of the built-in date and time formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Literal, colour and locale tokens in a custom format, ignored when detecting date formats.
_IGNORED_FORMAT_TOKEN_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^]]*]|General')


class Row(NamedTuple):
    """A sheet row: its number, cell text by column number, and the columns that contain dates."""

    number: int
    texts: dict[int, str]
    dates: set[int]


class Workbook:
    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        self._index = ElementTree.fromstring(self._zip.read("xl/workbook.xml"))
        self._namespace = self._index.tag.removesuffix("workbook")
        strings_path = "xl/sharedStrings.xml"
        items = (
            self._elements(strings_path, "si")
            if strings_path in self._zip.namelist()
            else ()
        )
        self._strings = [self._text(item) for item in items]
        self._date_styles = self._read_date_styles()

    @property
    def day_zero(self) -> str:
        """The epoch of the workbook's date serial numbers."""
        properties = self._index.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        return "1904-01-01" if uses_1904_epoch else "1899-12-30"

    def sheets(self) -> Iterator[tuple[str, str]]:
        """Yield each sheet's name and XML part path, in tab order."""
        relationships = ElementTree.fromstring(
            self._zip.read("xl/_rels/workbook.xml.rels")
        )
        targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
        for sheet in self._index.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            yield attributes["name"], posixpath.join(
                "xl", targets[attributes["id"]]
            ).lstrip("/")

    def rows(self, part_path: str) -> Iterator[Row]:
        """Yield the non-empty rows of a sheet."""
        row_number = 0
        value_tag = self._namespace + "v"
        inline_string_tag = self._namespace + "is"
        for element in self._elements(part_path, "row"):
            row_number = int(element.get("r", row_number + 1))
            column = 0
            row = Row(row_number, {}, set())
            for cell in element:
                column = (
                    _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                cell_type = cell.get("t", "n")
                value = cell.findtext(value_tag)
                if value and cell_type == "n":
                    row.texts[column] = _normalize_float_text(value)
                    if int(cell.get("s", 0)) in self._date_styles:
                        row.dates.add(column)
                elif value:
                    row.texts[column] = (
                        self._strings[int(value)] if cell_type == "s" else value
                    )
                elif (item := cell.find(inline_string_tag)) is not None:
                    row.texts[column] = self._text(item)
            if any(row.texts.values()):
                yield row

    def _read_date_styles(self) -> set[int]:
        if "xl/styles.xml" not in self._zip.namelist():
            return set()
        styles = ElementTree.fromstring(self._zip.read("xl/styles.xml"))
        date_format_ids = _DATE_FORMAT_IDS | {
            int(custom_format.attrib["numFmtId"])
            for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "[dmyhs]",
                _IGNORED_FORMAT_TOKEN_PATTERN.sub(
                    "", custom_format.attrib["formatCode"]
                ),
                re.I,
            )
        }
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            index
            for index, style in cell_styles
            if int(style.get("numFmtId", 0)) in date_format_ids
        }

    def _elements(
        self, part_path: str, local_name: str
    ) -> Iterator[ElementTree.Element]:
        tag = self._namespace + local_name
        with self._zip.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _text(self, item: ElementTree.Element) -> str:
        """Extract plain or rich text, decoding `_xHHHH_` escapes (UTF-16 units invalid in XML)."""
        runs = item.findall(self._namespace + "r") or [item]
        text = "".join([run.findtext(self._namespace + "t", "") for run in runs])
        if "_x" not in text:
            return text
        code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _normalize_float_text(value: str) -> str:
    """A stored fraction as it was typed: 4.505 for 4.5049999999999999."""
    return repr(float(value)) if "." in value else value


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
