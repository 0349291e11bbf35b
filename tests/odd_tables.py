"""Small edge-case test tables. All texts, chat turns and malformed files are synthetic."""

import math
import random
import re
import zlib
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

# DST starts on this day in the test session's time zone: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)
WORDS = "leave travel budget Badge café café οδηγία 規則 𠮟 m² ½ rhythm idiot don't know".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\xa0",
    "?!",
    "{context} {prompt} }{",
    'say "hi", then\\',
    " padded\r\nover two lines\r ",
    "'); DROP TABLE feedback; --",
    "I DON’T know. Useless, stupid idiot! Idiots? Rubbish_moron.",
    "NA",
    "🙂",
]
JUDGE_REPLIES = [
    None,
    "",
    "Quite close, I would say.",
    '```json\n{"score": 5}\n```',
    '{"score": 4, "justification": "cut of',
    '{"score": 4} and more',
    '{"score": 4},{"score": 3}',
    '[{"score": 4}]',
    "{'score': 4}",
    '{"score": 4,}',
    '{"score": 4, "extra": NaN}',
    '{"score": "4"}',
    '{"score": 4.0}',
    '{"score": 9}',
    '{"score": true}',
    '{"notes": {"score": 3}}',
    '{"score": 2, "score": null}',
    '{"score": "x", "score": 2, "justification": 5}',
    ' {"justification": "caf\\u00e9 \\"ok\\"", "score": 1}\n',
]


def make_pdf(pages, compress=False, trailer=b"", broken_page=None):
    """Build a PDF with the given lines on each page, storing its objects in reverse order."""
    kids = b" ".join(b"%d 0 R" % (3 + 2 * page_no) for page_no in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] /Count %d >>" % (kids, len(pages)),
    ]
    for page_no, lines in enumerate(pages):
        data = (
            b"BT\n"
            + b"".join(b"(%s) Tj\nT*\n" % _escape_pdf_string(line) for line in lines)
            + b"ET"
        )
        stream_filter = (
            b" /Filter /FlateDecode" if compress or page_no == broken_page else b""
        )
        if compress and page_no != broken_page:
            data = zlib.compress(data)
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (4 + 2 * page_no)
        )
        objects.append(
            b"<< /Length %d%s >>\nstream\n%s\nendstream"
            % (len(data), stream_filter, data)
        )
    objects.append(b"<< /Title (\\(not page text\\) Tj /Encrypt) >>")
    body, xref_entries = b"%PDF-1.4\n", []
    for object_no, content in reversed(list(enumerate(objects, start=1))):
        xref_entries.insert(0, b"%010d 00000 n \n" % len(body))
        body += b"%d 0 obj\n%s\nendobj\n" % (object_no, content)
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1) + b"".join(
        xref_entries
    )
    footer = b"trailer\n<< /Root 1 0 R%s >>\nstartxref\n%d\n%%%%EOF\n" % (
        trailer,
        len(body),
    )
    return body + xref_table + footer


def _escape_pdf_string(line):
    escaped = re.sub(rb"([()\\])", rb"\\\1", line.encode("cp1252"))
    return re.sub(rb"[^ -~]", lambda match: b"\\%03o" % ord(match[0]), escaped)


def _random_prose(dice, num_words):
    separators = [" "] * 12 + [". ", ", ", "\n", "\n\n", "\n\n\n", "\r\n"]
    return "".join(
        dice.choice(WORDS) + dice.choice(separators) for _ in range(num_words)
    )


def _random_text(dice):
    return (
        dice.choice(EDGE_CASE_TEXTS)
        if dice.random() < 0.4
        else _random_prose(dice, dice.randint(1, 5))
    )


def _random_timestamp(dice):
    days = dice.choice([0, 0, 0, 1, 6, 7, 12])
    micros = dice.choice([0, 0, 0, 120_000])
    return START + timedelta(days, minutes=7 * dice.randint(0, 20), microseconds=micros)


def _with_duplicates(dice, rows):
    rows = rows + dice.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    return dice.sample(rows, len(rows))


def _pdf_files(dice):
    plain_pdf = make_pdf(
        [["Travel (budget) \\ café €5", ""], [], ["endstream trailer /Encrypt"]]
    )
    long_pdf = make_pdf(
        [[f"leave rule {n} of the travel budget" for n in range(90)]], compress=True
    )
    contents = {
        "a/plain [1] 100%.pdf": plain_pdf,
        "a/deep/x=1/copy {of} it*.pdf": plain_pdf,
        "a/long.pdf": long_pdf,
        "top.pdf": long_pdf + b" \r\n",
        "a/no pages.pdf": make_pdf([]),
        "a/blank.pdf": make_pdf([[], [" \xa0"], []]),
        "b/cut.pdf": plain_pdf[:-30],
        "b/page.pdf": b"<html>%%EOF",
        "b/empty.pdf": b"",
        "b/locked.pdf": make_pdf([["x"]], trailer=b" /Encrypt 9 0 R"),
        "b/broken.pdf": make_pdf([["fine"], ["lost"]], broken_page=1),
        "b/hollow.pdf": b"%PDF-1.4\n%%EOF",
        "c/upper.PDF": plain_pdf,
        "c/notes.txt": plain_pdf,
        "c/_draft.pdf": plain_pdf,
        "c/.cache/inner.pdf": plain_pdf,
        "c/_x=1/inner.pdf": plain_pdf,
        "c/_metadata.pdf": plain_pdf,
    }
    timestamps = [
        datetime(2025, 3, 17),
        datetime(1999, 1, 1),
        datetime(2025, 3, 9, 2, 15),
    ]
    return [
        (path, timestamps[i % 3], len(content), content)
        for i, (path, content) in enumerate(contents.items())
    ]


def _policy_documents(dice):
    clause = _random_prose(dice, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *[clause] * 6,
        "規則" * 1200,
        "word " * 500,
        "x" * 900 + " y",
    ]
    texts += [_random_prose(dice, 400) for _ in range(5)]
    return [
        (
            f"{'ab'[i % 2]}/{dice.choice(['z', 'é', 'ﬁ', '𠮟'])}{i}.pdf",
            _random_timestamp(dice),
            i,
            "ab"[i % 2] if text and text.strip() else "blank",
            dice.choice([None, "", " ", "Title {quote}"]),
            text,
        )
        for i, text in enumerate(texts)
    ]


def _policy_changes(dice):
    existing_docs = [row[:2] for row in _policy_documents(random.Random(0))][8:]
    targets = existing_docs + [(f"a/new{i}.pdf", START) for i in range(3)]
    rows = []
    for change_id in range(-5, 35):
        path, timestamp = dice.choice(targets)
        change_type = dice.choice(["put", "put", "delete", "PUT"])
        timestamp += timedelta(seconds=dice.randint(-1, 1))
        text = dice.choice([_random_text(dice), _random_prose(dice, 250)])
        rows.append(
            (
                change_id,
                path,
                change_type,
                timestamp,
                _random_timestamp(dice),
                None,
                "a",
                _random_text(dice),
                text,
            )
        )
    return _with_duplicates(dice, rows)


def _csv_uploads(dice):
    test_sets = [
        b'\xef\xbb\xbf\r\n\nground_truth,x,"inputs"\r\n"a\r\n""b"", c",,leave\r\n\r\nNA,,NA',
        b'inputs,ground_truth\nshort\n"",""\n""\na,b,c\n,\n \nlone\rreturn,\\\nshort\n',
        "inputs,ground_truth\ntravel 規則,Useless idiot. Fine\n?!,🙂\n".encode(),
        b"inputs,ground_truth\nleave,\n",
        b"inputs,ground_truth",
        b"inputs,ground_truth,inputs\na,b,c\n",
        b"Inputs,ground_truth\na,b\n",
        b'inputs,ground_truth\n"open,b\n',
        b'inputs,ground_truth\n"closed"early,b\n',
        b"inputs,ground_truth\ncaf\xe9,b\n",
        b"\n\n",
        b"",
    ]
    surveys = [
        b"respondent_10,question,respondent_2,respondent_02,,,respondent_0\n007,Why?,,x,y,z,1.0\n",
        b"question,respondent_1\nWhy?, a \nWhy?\n,orphan\nWhy?,b,c\n{prompt},{prompt}\n",
        b'question,"respondent_1\n",respondent_1234567890\nAlone?,a,b\n',
        b"question,respondent_1,respondent_1\nWhy?,a,b\n",
        b"respondent_1\na\n",
    ]
    uploads = (
        [("eval", c) for c in test_sets]
        + [("survey", c) for c in surveys]
        + [("x", b"\xff")]
    )
    return [
        (f"{kind}/{n}.csv", kind, START, content)
        for n, (kind, content) in enumerate(uploads)
    ]


def _eval_questions(dice):
    questions = [
        *EDGE_CASE_TEXTS,
        "leave",
        "leave",
        *(_random_prose(dice, 12) for _ in range(10)),
    ]
    return [(i, text, _random_text(dice)) for i, text in enumerate(questions)]


def _eval_sources(dice):
    paths = [row[0] for row in _policy_documents(random.Random(0))] + [
        None,
        "a/gone.pdf",
        "A/Z0",
    ]
    return [(i, dice.randint(0, 30), dice.choice(paths)) for i in range(120)]


def _random_vectors(dice, count):
    invalid = [
        None,
        [],
        [0.5] * 32,
        *([x] + [0.0] * 63 for x in (None, math.nan, -math.inf)),
    ]
    ties = [
        [0.0] * 64,
        [-0.0] * 64,
        [0.5] + [0.0] * 63,
        *[[0.0625] * 64] * (count // 2),
    ]
    centroids = [random.Random(seed).choices([-0.1, 0.1], k=64) for seed in range(3)]
    clustered = [
        [x + dice.gauss(0, 0.04) for x in dice.choice(centroids)] for _ in range(count)
    ]
    return invalid + ties + clustered


def _index_passages(dice):
    vectors = _random_vectors(dice, 60)
    paths = ["a/big.pdf"] * 4 + ["a/small.pdf", "other.pdf", "folder/"]
    return [
        (
            key,
            dice.choice(paths),
            i,
            dice.choice([None, "", "T"]),
            _random_text(dice) or "",
            vector,
        )
        for i, (key, vector) in enumerate(
            zip(dice.sample(range(-99, 99), 198), vectors)
        )
    ]


def _question_vectors(dice):
    return [
        (qid, "Why?", vector) for qid, vector in enumerate(_random_vectors(dice, 6))
    ]


def _experiment_runs(dice):
    templates = [
        "Use this.\n\n{context}",
        "{{{question}}} {{context}}\n\n\n{context}{context}",
    ]
    templates += [None, "", "No placeholder", "{other}", "{context", "{context}}"]
    return [
        (
            f"{run_no:032x}",
            dice.randint(0, 2),
            dice.choice(["qa"] * 6 + ["survey", "QA"]),
            _random_timestamp(dice),
            dice.choice(["FINISHED"] * 5 + ["finished", "FAILED"]),
            dice.choice([None, 1, 200, 700, 700]),
            dice.choice([None, -1, 0, 200, 300]),
            dice.choice([None, 0, 2, 5, 5]),
            dice.choice([None, "vec"]),
            dice.choice([None, "", "small", "unknown"]),
            dice.choice([None, 0.0, 0.25, 1.0]),
            dice.choice([None, -1, 0, 3, 256]),
            dice.choice(templates + templates[:2] * 2),
            dice.choice([None, "{prompt}"]),
        )
        for run_no in range(40)
    ]


def _run_calls(dice):
    def random_passage():
        metadata = {
            "title": dice.choice([None, "", "T"]),
            "path": dice.choice([None, "", "a/b"]),
        }
        passage = {
            "page_content": _random_text(dice),
            "metadata": dice.choice([None, metadata, metadata]),
        }
        return dice.choice([None, passage, passage, passage])

    rows = []
    for call_id in range(-20, 380):
        ground_truth = _random_text(dice)
        valid_reply = f'{{"score": {dice.randint(1, 5)}, "justification": "Made up."}}'
        rows.append(
            (
                call_id,
                f"{dice.choice([0, dice.randint(3, 42), dice.randint(3, 42)]):032x}",
                _random_timestamp(dice),
                dice.choice([None, "", "{context}?", "ﬁ", "𠮟", "a", "A", "b"]),
                ground_truth,
                dice.choice(
                    [None, *[[random_passage() for _ in range(dice.randint(0, 3))]] * 5]
                ),
                dice.choice(
                    [
                        ground_truth,
                        None,
                        _random_text(dice),
                        _random_text(dice),
                        _random_prose(dice, 20),
                    ]
                ),
                dice.choice([None, None, None, "", "timeout"]),
                dice.choice([None, dice.randint(1, 900)]),
                dice.choice([valid_reply, valid_reply, dice.choice(JUDGE_REPLIES)]),
            )
        )
    return _with_duplicates(dice, rows)


def _chat_events(dice):
    rows = []
    for event_id in range(-30, 470):
        event_time = _random_timestamp(dice)
        rows.append(
            (
                event_id,
                dice.choice([0, 0, 0, 1, dice.randint(2, 40)]),
                dice.choice(["ana", "Ana", "björn"]),
                dice.choice(["a", "a", "b", "blank", "", "A"]),
                event_time,
                event_time + timedelta(minutes=10, microseconds=dice.randint(-1, 1)),
                dice.choice(["message"] * 6 + ["vote"] * 6 + ["clear", "Message"]),
                dice.choice(
                    [_random_text(dice), _random_text(dice), "Leave?", "leave"]
                ),
                _random_text(dice),
                dice.choice(
                    ["True", "True", "tRUE", "False", None, " true", "true\n", "1"]
                ),
                dice.choice([None, dice.randint(0, 9), dice.randint(-30, 500)]),
            )
        )
    return _with_duplicates(dice, rows)


def _survey(dice):
    rows = [
        (n, _random_text(dice), *(_random_text(dice) for _ in range(12)))
        for n in range(30)
    ]
    return [*rows, (30, *rows[0][1:]), (31, "Why?", *[None] * 12), (32, *[None] * 13)]


def _survey_responses(dice):
    questions = [(1, "Why?")] * 12 + [(1, "why?"), (2, "Why?"), (2, "")]
    respondent_nos = [*range(-5, 4500, 7), -(2**63), 2**40, 2**63 - 1]
    rows = []
    for response_id in range(1400):
        question = dice.choice(questions)
        respondent_no = dice.choice(
            respondent_nos if question == questions[0] else respondent_nos[-22:]
        )
        long_response = "e" * dice.choice([1999, 4000, 4001, 9000])
        response = long_response if dice.random() < 0.03 else _random_text(dice)
        rows.append(
            (
                response_id,
                *question,
                respondent_no,
                response,
                _random_timestamp(dice),
                _random_timestamp(dice),
            )
        )
    rows.append((-1, 3, "Withdrawn?", 1, None, START, START))
    # Boundary cases: one prompt exactly at the maximum length, and one a character over it.
    rows += [(-2 - n, 4 + n, "Q", 1, "e" * (15_961 + n), START, START) for n in (0, 1)]
    return _with_duplicates(dice, rows)


_TABLE_BUILDERS = {
    "pdf_files": _pdf_files,
    "policy_documents": _policy_documents,
    "policy_changes": _policy_changes,
    "csv_uploads": _csv_uploads,
    "eval_questions": _eval_questions,
    "eval_sources": _eval_sources,
    "index_passages": _index_passages,
    "question_vectors": _question_vectors,
    "experiment_runs": _experiment_runs,
    "run_calls": _run_calls,
    "chat_events": _chat_events,
    "survey": _survey,
    "survey_responses": _survey_responses,
}


def write_edge_case_tables(folder, sample_dir, seed=0):
    """Write each edge-case table as Parquet, using the schema of the matching sample table."""
    for name, build_rows in _TABLE_BUILDERS.items():
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in build_rows(random.Random(seed))
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(folder, sample_dir):
    for name in _TABLE_BUILDERS:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
