"""Per-page text extraction from PDF files.

A parser is any picklable function that maps a file's bytes to the text of each page. The built-in
parser handles plain text exports; :func:`parse_with_pypdf` handles other PDFs and needs ``pypdf``.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

PdfParser = Callable[[bytes], list[str]]

# The single-character escapes of a PDF literal string. An escaped line break continues the line.
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.DOTALL)
_STRING = rb"\(((?:[^\\()]++|\\.|\((?:[^\\()]|\\.)*+\))*+)\)"
# Text-showing operators other than Tj on a literal string, plus Do, as a form may contain text.
_OTHER_TEXT_OPERATORS = rb"""(?<![/\w])(?:T[jJ]|Do)\b|['"]"""
_CONTENT_TOKEN = re.compile(
    _STRING + rb"(\s*Tj)?|%[^\r\n]*|([()])|(" + _OTHER_TEXT_OPERATORS + b")", re.DOTALL
)
_XREF_LINE = re.compile(rb"(\d+) +(\d+)(?: +([nf]))?")
_OBJECT_REF = re.compile(rb"(\d+)\s+\d+\s+R")
_OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj(.*?)(endobj|stream\r?\n)", re.DOTALL)


class UnreadablePdfError(ValueError):
    """Raised when a file cannot be parsed. ``reason`` holds a short error code."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def parse_text_export(content: bytes) -> list[str]:
    """Parse a PDF that has one cross-reference table and draws WinAnsi text lines with ``Tj``.

    Text drawn in any other way raises :class:`UnreadablePdfError` to avoid silent data loss.
    """
    if not content:
        raise UnreadablePdfError("empty", "the file has no bytes")
    if not content.startswith(b"%PDF-"):
        raise UnreadablePdfError("not_pdf", "the file has no PDF header")
    if not content.rstrip().endswith(b"%%EOF"):
        raise UnreadablePdfError("truncated", "the file has no end marker")
    body, _, trailer = content.rpartition(b"trailer")
    if body and re.search(rb"/Encrypt\b", trailer):
        raise UnreadablePdfError("encrypted", "the file is encrypted")
    xref_table = body[int(_require_match(rb"startxref\s+(\d+)", trailer)) :]
    objects = _PdfObjects(content, _require_match(rb"(?s)\Axref(.*)", xref_table))
    catalog = objects.dictionary(int(_require_match(rb"/Root\s+(\d+)", trailer)))
    pages = objects.pages(int(_require_match(rb"/Pages\s+(\d+)", catalog)), set())
    return [
        _extract_page_text(map(objects.stream, _get_object_refs(b"Contents", page)))
        for page in pages
    ]


def parse_with_pypdf(content: bytes) -> list[str]:
    """Parse a PDF with ``pypdf``, which must be installed on the executors."""
    from pypdf import PdfReader

    return [page.extract_text() for page in PdfReader(io.BytesIO(content)).pages]


class _PdfObjects:
    """Looks up a PDF's indirect objects by number through its cross-reference table."""

    def __init__(self, content: bytes, table: bytes):
        self.content = content
        self.offsets: dict[int, int] = {}
        object_id = 0
        for first_field, _, entry_type in _XREF_LINE.findall(table):
            if entry_type == b"n":
                self.offsets[object_id] = int(first_field)
            object_id = object_id + 1 if entry_type else int(first_field)

    def dictionary(self, object_id: int) -> bytes:
        return self._find(object_id)[2]

    def stream(self, object_id: int) -> bytes:
        match = self._find(object_id)
        end = match.end() + int(_require_match(rb"/Length\s+(\d+)", match[2]))
        _require_match(rb"\A\s*(endstream)", self.content[end : end + 16])
        data = self.content[match.end() : end]
        if b"/Filter" not in match[2]:
            return data
        _require_match(rb"/Filter[\s\[]*(/FlateDecode)", match[2])
        return zlib.decompress(data)

    def pages(self, object_id: int, visited: set[int]) -> Iterator[bytes]:
        node = self.dictionary(object_id)
        if _require_match(rb"/Type\s*/(Pages?)\b", node) == b"Page":
            yield node
            return
        if object_id in visited or b"/Kids" not in node:
            raise UnreadablePdfError("damaged", "the page tree is broken")
        visited.add(object_id)
        for child_id in _get_object_refs(b"Kids", node):
            yield from self.pages(child_id, visited)

    def _find(self, object_id: int) -> re.Match:
        match = _OBJECT.match(self.content, self.offsets.get(object_id, 0))
        if not match or int(match[1]) != object_id:
            raise UnreadablePdfError("damaged", f"object {object_id} is missing")
        return match


def _extract_page_text(streams: Iterable[bytes]) -> str:
    lines = []
    for match in _CONTENT_TOKEN.finditer(b"\n".join(streams)):
        literal, tj_operator, unmatched_paren, unsupported_operator = match.groups()
        if unsupported_operator:
            raise UnreadablePdfError(
                "damaged",
                f"this parser cannot read the operator {unsupported_operator!r}",
            )
        if unmatched_paren:
            raise UnreadablePdfError("damaged", "a page holds a broken string")
        if tj_operator:
            lines.append(_ESCAPE.sub(_unescape, literal))
    return b"\n".join(lines).decode("cp1252")


def _require_match(pattern: bytes, data: bytes) -> bytes:
    match = re.search(pattern, data)
    if not match:
        raise UnreadablePdfError(
            "damaged", f"the file's structure lacks {pattern.decode()}"
        )
    return match[1]


def _get_object_refs(key: bytes, dictionary: bytes) -> list[int]:
    match = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", dictionary)
    return (
        [int(object_id) for object_id in _OBJECT_REF.findall(match[1])] if match else []
    )


def _unescape(escape: re.Match) -> bytes:
    octal, character = escape.groups(b"")
    return (
        bytes([int(octal, 8) & 0xFF]) if octal else _ESCAPES.get(character, character)
    )
