"""Naive reference implementations of the library's logic. They share no code with the library."""

import codecs
import csv
import hashlib
import io
import json
import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq


@cache
def table(data_dir, name):
    """Read a table's rows, deduplicated on its first column."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return list({next(iter(row.values())): row for row in rows}.values())


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def words(text):
    runs = groupby(text, lambda char: unicodedata.category(char)[0] in "LN")
    return ["".join(run) for is_word, run in runs if is_word]


@cache
def tokens(text):
    return words(text.lower())


def excerpt(text):
    return None if text is None else " ".join(tokens(text)[:30])


@cache
def embed(text, dimension=64):
    hashes = [
        int(hashlib.md5(token.encode()).hexdigest()[:8], 16) for token in tokens(text)
    ]
    counts = Counter(value % dimension for value in hashes)
    norm = math.sqrt(sum(count**2 for count in counts.values())) or 1
    return [
        math.floor(counts[bucket] / norm * 4096) / 4096 for bucket in range(dimension)
    ]


def split(text, size, overlap):
    return [chunk for _, chunk in split_with_offsets(text, size, overlap)]


def split_with_offsets(
    text, size, overlap, offset=0, separators=("\n\n", "\n", " ", "")
):
    separator_index, separator = next(
        (i, s) for i, s in enumerate(separators) if s in text
    )
    first, *rest = text.split(separator) if separator else ["", *text]
    raw_chunks, window, length = [], [], 0
    for piece in filter(None, [first, *(separator + piece for piece in rest)]):
        if len(piece) >= size:
            raw_chunks.append((offset - length, "".join(window)))
            window, length = [], 0
            if remaining_separators := separators[separator_index + 1 :]:
                raw_chunks += split_with_offsets(
                    piece, size, overlap, offset, remaining_separators
                )
            else:
                raw_chunks.append((offset, piece))
        else:
            if length + len(piece) > size:
                raw_chunks.append((offset - length, "".join(window)))
                while length > overlap or length + len(piece) > size:
                    length -= len(window.pop(0))
            window.append(piece)
            length += len(piece)
        offset += len(piece)
    raw_chunks.append((offset - length, "".join(window)))
    return [
        (start + len(raw) - len(raw.lstrip()), raw.strip())
        for start, raw in raw_chunks
        if raw.strip()
    ]


def chunks(documents, size=900, overlap=300, dimension=64):
    """Return chunks with their document's columns, in tie-break order (path, chunk number)."""
    return [
        document
        | {
            "chunk_no": chunk_no,
            "chunk_text": text,
            "embedding": embed(text, dimension),
        }
        | {"title": document.get("title") or document["path"].split("/")[-1]}
        for document in sorted(documents, key=lambda row: row["path"])
        for chunk_no, text in enumerate(
            split(document["pdf_text"] or "", size, overlap)
        )
    ]


class ReferenceRetriever:
    def __init__(self, passages, dimension=64, reply_tokens=30):
        self.passages = passages
        self.dimension = dimension
        self.reply_tokens = reply_tokens
        self.vectors = np.reshape(
            [p["embedding"] for p in passages], (len(passages), dimension)
        )

    def distances(self, vector):
        return ((self.vectors - vector) ** 2).sum(axis=1)

    def nearest(self, question, k=4):
        distances = self.distances(embed(question, self.dimension))
        top_k_indices = np.argsort(distances, kind="stable")[:k]
        return [
            self.passages[i] | {"distance": float(distances[i])} for i in top_k_indices
        ]

    def answer(self, question, k=4):
        """Return the source names, context and answer for a question."""
        if question is None:
            return [], None, None
        hits = self.nearest(question, k)
        texts = [hit["chunk_text"] for hit in hits]
        reply = " ".join(
            [token for text in texts for token in tokens(text)][: self.reply_tokens]
        )
        return (
            [f"{hit['path']}#{hit['chunk_no']}" for hit in hits],
            "\n\n".join(texts),
            reply,
        )


def is_valid_embedding(vector):
    return len(vector or []) == 64 and all(
        x is not None and math.isfinite(x) for x in vector
    )


def is_counted(file):
    is_hidden = any(segment[0] in "_." for segment in file["path"].split("/"))
    return file["path"].endswith(".pdf") and bool(file["content"]) and not is_hidden


def read_pdf(content):
    """Parse a PDF without using its xref table. Return (page texts, None) or (None, error)."""
    if not content:
        return None, "empty"
    if not content.startswith(b"%PDF-"):
        return None, "not_pdf"
    if not content.rstrip().endswith(b"%%EOF"):
        return None, "truncated"
    if b"/Encrypt" in content.split(b"trailer")[-1]:
        return None, "encrypted"
    try:
        pages = []
        for page_id in re.findall(
            rb"(\d+) 0 R", content.split(b"/Kids [")[1].split(b"]")[0]
        ):
            page = content.split(b"\n%s 0 obj" % page_id)[1]
            body = content.split(
                b"\n%s 0 obj" % re.search(rb"/Contents (\d+)", page)[1]
            )[1]
            header, data = body.split(b"stream\n", 1)
            data = data[: int(re.search(rb"/Length (\d+)", header)[1])]
            lines = (zlib.decompress(data) if b"Flate" in header else data).split(b"\n")
            escaped = b"\n".join(line[1:-4] for line in lines if line.endswith(b") Tj"))
            unescaped, _ = codecs.escape_decode(
                re.sub(rb"\\([()])|(\\.)", rb"\1\2", escaped)
            )
            pages.append(unescaped.decode("cp1252"))
        return pages, None
    except (IndexError, zlib.error):
        return None, "damaged"


def pdf_text(content):
    pages, _ = read_pdf(content)
    return None if pages is None else "\n".join(pages)


def respondent_no(name):
    match = re.fullmatch("respondent_(0|[1-9][0-9]{0,8})", name)
    return int(match[1]) if match else None


def read_csv(upload):
    """Parse a CSV upload and return its status, header and records."""
    if upload["kind"] not in ("eval", "survey"):
        return "unknown_kind", [], []
    try:
        text = re.sub(
            "\r(?!\n)", "<lone return>", upload["content"].decode("utf-8-sig")
        )
        lines = list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except UnicodeDecodeError:
        return "bad_encoding", [], []
    except csv.Error:
        return "bad_quoting", [], []
    lines = [
        [field.replace("<lone return>", "\r") for field in line]
        for line in lines
        if line
    ]
    header, *records = lines or [[]]
    required_columns = [
        "question",
        *(name for name in header if respondent_no(name) is not None),
    ]
    if upload["kind"] == "eval":
        required_columns = ["inputs", "ground_truth"]
    if any(header.count(name) != 1 for name in required_columns):
        return "bad_header", [], []
    return "ok", header, records


def read_csv_records(data_dir, kind):
    """Yield the path, record number and non-empty fields of each valid record."""
    for upload in table(data_dir, "csv_uploads"):
        _, header, records = read_csv(upload)
        for record_no, record in enumerate(records, start=1):
            if upload["kind"] == kind and len(record) <= len(header):
                yield upload["path"], record_no, {
                    n: v for n, v in zip(header, record) if v
                }


def judge(answer, ground_truth):
    if answer is None or ground_truth is None:
        return None
    actual = set(tokens(answer))
    expected = set(tokens(ground_truth))
    return (
        1 + math.floor(4 * len(actual & expected) / len(actual | expected))
        if actual | expected
        else 5
    )


def parse_verdict(reply):
    """Parse a judge reply and return its status, score and justification."""

    def reject_constant(constant):
        raise ValueError(constant)

    if reply is None:
        return "missing", None, None
    try:
        verdict = json.loads(reply, parse_constant=reject_constant)
        score = verdict.get("score")
        justification = verdict.get("justification")
    except (ValueError, AttributeError):
        return "not_json", None, None
    if type(score) is not int or not 1 <= score <= 5:
        return "bad_score", None, None
    return "ok", score, justification if isinstance(justification, str) else None


def read_current_responses(data_dir):
    """Return the latest responses for each question in respondent order, then drop null ones."""
    keys = "survey_id", "question", "respondent_no"
    latest = [
        max(versions, key=lambda row: (row["submitted_at"], row["response_id"]))
        for _, versions in sorted(
            group_rows(table(data_dir, "survey_responses"), *keys).items()
        )
    ]
    return group_rows(
        [row for row in latest if row["response"] is not None], "survey_id", "question"
    )
