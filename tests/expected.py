"""Brute-force reference implementations of queries with no SQL equivalent, named by query."""

from collections import Counter, defaultdict
from functools import cache
from operator import itemgetter

from tests import plain
from tests.plain import ReferenceRetriever, group_rows, mean, table


def _chunks(data_dir, size=900, overlap=300, dimension=64):
    return plain.chunks(table(data_dir, "policy_documents"), size, overlap, dimension)


@cache
def _answers(data_dir, size=900, overlap=300, k=4, dimension=64, reply_tokens=30):
    retriever = ReferenceRetriever(
        _chunks(data_dir, size, overlap, dimension), dimension, reply_tokens
    )
    return [
        (q, *retriever.answer(q["inputs"], k))
        for q in table(data_dir, "eval_questions")
    ]


def turns_with_hits(data_dir, chunk_filter=lambda chunk: True):
    collections = group_rows(filter(chunk_filter, _chunks(data_dir)), "collection")
    retrievers = defaultdict(
        lambda: ReferenceRetriever([]),
        {c: ReferenceRetriever(p) for c, p in collections.items()},
    )
    turn_counts = Counter()
    for event in sorted(
        table(data_dir, "chat_events"), key=itemgetter("event_time", "event_id")
    ):
        if event["kind"] == "clear":
            turn_counts[event["session_id"]] = 0
        elif event["kind"] == "message" and event["user_message"] is not None:
            turn_counts[event["session_id"]] += 1
            hits = retrievers[event["collection"]].nearest(event["user_message"])
            yield event, turn_counts[event["session_id"]], hits


def reply_from_hits(hits):
    return " ".join(
        [token for hit in hits for token in plain.tokens(hit["chunk_text"])][:30]
    )


def parsed_files(data_dir):
    eligible_files = filter(plain.is_counted, table(data_dir, "pdf_files"))
    return [
        file | {"pdf_text": plain.pdf_text(file["content"])} for file in eligible_files
    ]


def _responses(fields):
    numbered = [(plain.respondent_no(name), text) for name, text in fields.items()]
    return sorted(cell for cell in numbered if cell[0] is not None)


def extract_pdf_pages(data_dir):
    for file in table(data_dir, "pdf_files"):
        for page_no, text in enumerate(
            plain.read_pdf(file["content"])[0] or [], start=1
        ):
            yield file["path"], page_no, text


def trace_chunks_to_pages(data_dir):
    for file in parsed_files(data_dir):
        pages = plain.read_pdf(file["content"])[0] or []
        page_by_offset = [
            page_no for page_no, text in enumerate(pages, start=1) for _ in text + "\n"
        ]
        for chunk_no, (offset, text) in enumerate(
            plain.split_with_offsets("\n".join(pages), 900, 300)
        ):
            assert file["pdf_text"][offset : offset + len(text)] == text
            yield file["path"], chunk_no, text, offset, page_by_offset[
                offset
            ], page_by_offset[offset + len(text) - 1]


def quarantine_bad_files(data_dir):
    for file in table(data_dir, "pdf_files"):
        if reason := plain.read_pdf(file["content"])[1]:
            yield file["path"], file["length"], reason


def ingest_audit(data_dir):
    counts_by_folder = defaultdict(Counter)
    for file in table(data_dir, "pdf_files"):
        counts = counts_by_folder[
            file["path"].split("/")[0] if "/" in file["path"] else ""
        ]
        counts.update(files=1, bytes=file["length"])
        pages, _ = plain.read_pdf(file["content"])
        if not plain.is_counted(file):
            counts.update(skipped=1)
        elif pages is None:
            counts.update(unreadable=1)
        elif not "".join(pages).strip():
            counts.update(textless=1)
        else:
            counts.update(usable=1, pages=len(pages))
    get_columns = itemgetter(
        "files", "bytes", "skipped", "unreadable", "textless", "usable", "pages"
    )
    return [
        (folder, *get_columns(counts)) for folder, counts in counts_by_folder.items()
    ]


def scan_eval_csv(data_dir):
    for path, record_no, fields in plain.read_csv_records(data_dir, "eval"):
        yield path, record_no, fields.get("inputs"), fields.get("ground_truth")


def load_survey_csv(data_dir):
    for path, record_no, fields in plain.read_csv_records(data_dir, "survey"):
        for respondent, text in _responses(fields):
            yield path, record_no, respondent, fields.get("question"), text


def validate_csv_uploads(data_dir):
    for upload in table(data_dir, "csv_uploads"):
        status, header, records = plain.read_csv(upload)
        question_col = "inputs" if upload["kind"] == "eval" else "question"
        valid_records = [
            dict(zip(header, record))
            for record in records
            if len(record) <= len(header)
        ]
        questions = [
            fields[question_col] for fields in valid_records if fields.get(question_col)
        ]
        counts = [
            len(records),
            len(records) - len(valid_records),
            sum(len(record) < len(header) for record in records),
            len(valid_records) - len(questions),
            len(questions) - len(set(questions)),
        ]
        yield upload["path"], status, *(
            count if status == "ok" else None for count in counts
        )


def upload_rejections(data_dir):
    for upload in table(data_dir, "csv_uploads"):
        status, header, records = plain.read_csv(upload)
        if status != "ok":
            yield upload["path"], None, status
        for record_no, record in enumerate(records, start=1):
            if len(record) > len(header):
                yield upload["path"], record_no, "too_many_fields"


def summarize_survey_uploads(data_dir):
    for path, record_no, fields in plain.read_csv_records(data_dir, "survey"):
        responses = [
            f"Respondent {respondent}:\n{text}"
            for respondent, text in _responses(fields)
        ]
        question = fields.get("question")
        prompt = question and f"Question: {question}\n\nResponses:\n\n" + "\n\n".join(
            responses
        )
        yield path, record_no, question, len(responses), prompt and len(
            prompt
        ), plain.excerpt(prompt)


def chunk_documents(data_dir):
    return map(itemgetter("path", "chunk_no", "chunk_text"), _chunks(data_dir))


def chunk_long_documents(data_dir):
    return chunk_documents(data_dir)


def chunk_settings_profile(data_dir):
    for settings in [(900, 300), (900, 0), (500, 10)]:
        for collection, documents in group_rows(
            table(data_dir, "policy_documents"), "collection"
        ).items():
            chunks = plain.chunks(documents, *settings)
            lengths = [len(chunk["chunk_text"]) for chunk in chunks]
            n_empty = len(documents) - len(group_rows(chunks, "path"))
            n_tokens = sum(len(plain.tokens(chunk["chunk_text"])) for chunk in chunks)
            chunk_stats = (
                len(chunks),
                sum(lengths),
                n_tokens,
                max(lengths, default=None),
            )
            yield *settings, collection, len(documents), n_empty, *chunk_stats


def embed_distinct_chunks(data_dir):
    for text, occurrences in group_rows(_chunks(data_dir), "chunk_text").items():
        yield plain.sha256(text), plain.embed(text), len(occurrences), len(
            group_rows(occurrences, "path")
        )


def build_vector_index(data_dir):
    metadata_cols = ["collection", "modification_time", "title"]
    get_columns = itemgetter(
        "path", "chunk_no", "chunk_text", "embedding", *metadata_cols
    )
    return map(get_columns, _chunks(data_dir))


def load_vector_index(data_dir):
    for passage in table(data_dir, "index_passages"):
        vector, keys = passage["embedding"], itemgetter(
            "passage_id", "path", "chunk_no"
        )(passage)
        if plain.is_valid_embedding(vector):
            yield *keys, "ok", sum(x * x for x in vector)
        elif vector is None:
            yield *keys, "missing", None
        else:
            yield *keys, "not_finite" if len(vector) == 64 else "wrong_dimension", None


def _chunks_after_changes(data_dir):
    latest_by_path = {row["path"]: row for row in table(data_dir, "policy_documents")}
    for change in sorted(
        table(data_dir, "policy_changes"), key=itemgetter("change_id")
    ):
        latest_time = latest_by_path.get(change["path"], change)["modification_time"]
        if (
            change["kind"] in ("put", "delete")
            and change["modification_time"] >= latest_time
        ):
            latest_by_path[change["path"]] = change
    return plain.chunks(
        row for row in latest_by_path.values() if row.get("kind") != "delete"
    )


def refresh_vector_index(data_dir):
    for chunk in _chunks_after_changes(data_dir):
        yield *itemgetter("path", "chunk_no", "chunk_text", "embedding")(
            chunk
        ), "kind" in chunk


def retrieve_top_k_bulk(data_dir):
    retriever = ReferenceRetriever(_chunks(data_dir))
    for path, record_no, question, _ in scan_eval_csv(data_dir):
        for rank, hit in enumerate(
            retriever.nearest(question) if question else [], start=1
        ):
            yield path, record_no, rank, hit["path"], hit["chunk_no"], hit["distance"]


def similarity_join_bulk(data_dir):
    retriever = ReferenceRetriever(_chunks(data_dir))
    for path, record_no, question, _ in scan_eval_csv(data_dir):
        distances = (
            retriever.distances(plain.embed(question)).tolist() if question else []
        )
        for chunk, distance in zip(retriever.passages, distances):
            if distance <= 0.4:
                yield path, record_no, chunk["path"], chunk["chunk_no"], distance


def retrieval_depth_sweep(data_dir):
    for k in range(1, 9):
        coverages, context_lengths = [], []
        for question, _, context, _ in _answers(data_dir, k=k):
            expected_tokens = set(plain.tokens(question["ground_truth"] or ""))
            if expected_tokens and context is not None:
                context_tokens = {
                    token
                    for part in context.split("\n\n")
                    for token in plain.tokens(part)
                }
                coverages.append(
                    len(expected_tokens & context_tokens) / len(expected_tokens)
                )
                context_lengths.append(len(context))
        yield k, len(coverages), coverages.count(1), mean(coverages), mean(
            context_lengths
        )


def retrieval_hit_rate(data_dir):
    paths = {document["path"] for document in table(data_dir, "policy_documents")}
    labels = group_rows(table(data_dir, "eval_sources"), "question_id")
    ranks = []
    for question, sources, _, _ in _answers(data_dir, k=8):
        relevant_paths = paths & {
            label["path"] for label in labels[question["question_id"]]
        }
        if relevant_paths and question["inputs"] is not None:
            hit_ranks = [
                n
                for n, source in enumerate(sources, 1)
                if source.rpartition("#")[0] in relevant_paths
            ]
            ranks.append(min(hit_ranks, default=9))
    for k in range(1, 9):
        hits = [rank <= k for rank in ranks]
        yield k, len(ranks), sum(hits), mean(hits), mean(
            h / r for h, r in zip(hits, ranks)
        )


def document_retrieval_counts(data_dir):
    retrieved_chunks = defaultdict(set)
    message_counts = Counter()
    top_hit_counts = Counter()
    for _, _, hits in turns_with_hits(data_dir):
        message_counts.update({hit["path"] for hit in hits})
        top_hit_counts.update(hit["path"] for hit in hits[:1])
        for hit in hits:
            retrieved_chunks[hit["path"]].add(hit["chunk_no"])
    chunks_by_path = group_rows(_chunks(data_dir), "path")
    for document in table(data_dir, "policy_documents"):
        path = document["path"]
        counts = (
            len(chunks_by_path[path]),
            len(retrieved_chunks[path]),
            message_counts[path],
            top_hit_counts[path],
        )
        yield path, document["collection"], *counts


def content_gaps(data_dir):
    gaps = defaultdict(Counter)
    for event, _, hits in turns_with_hits(
        data_dir, lambda c: plain.words(c["chunk_text"])
    ):
        distance = hits[0]["distance"] if hits else None
        if plain.words(event["user_message"]) and (distance is None or distance > 1):
            gaps[event["collection"]][event["user_message"], distance] += 1
    for collection, counts in gaps.items():
        top_gaps = sorted(counts, key=lambda gap: (-counts[gap], gap[0]))[:10]
        for rank, (question, distance) in enumerate(top_gaps, start=1):
            yield collection, rank, question, counts[question, distance], distance


def questions_affected_by_changes(data_dir):
    retriever = ReferenceRetriever(_chunks_after_changes(data_dir))
    for question, sources, context, _ in _answers(data_dir):
        new_sources, new_context, _ = retriever.answer(question["inputs"])
        if context != new_context:
            yield question["question_id"], question["inputs"], sources, new_sources


def runs_around_changes(data_dir):
    """Yield each question's result and its number of uncached chat and judge calls per run.

    The first run precedes the document changes; the second and third follow them.
    """
    retrievers = [
        ReferenceRetriever(_chunks(data_dir)),
        *[ReferenceRetriever(_chunks_after_changes(data_dir))] * 2,
    ]
    for question in table(data_dir, "eval_questions"):
        seen_contexts, seen_answers = {None}, set()
        for run_no, retriever in enumerate(retrievers, start=1):
            sources, context, answer = retriever.answer(question["inputs"])
            score = plain.judge(answer, question["ground_truth"])
            new_calls = (
                context not in seen_contexts,
                score is not None and answer not in seen_answers,
            )
            yield run_no, question["question_id"], sources, answer, score, *map(
                int, new_calls
            )
            seen_contexts = seen_contexts | {context}
            seen_answers = seen_answers | {answer}


def answer_questions(data_dir):
    return [
        (question["question_id"], question["inputs"], *rest)
        for question, *rest in _answers(data_dir)
    ]


def answer_with_hosted_models(data_dir):
    for question, sources, _, answer in _answers(data_dir):
        yield question["question_id"], question[
            "inputs"
        ], sources, answer, None, "made-up"


def answer_from_run(data_dir):
    for question, sources, _, answer in _answers(data_dir, 500, 10, 3):
        yield question["question_id"], 500, 10, 3, sources, answer


def answer_from_pdf_files(data_dir):
    retriever = ReferenceRetriever(plain.chunks(parsed_files(data_dir)))
    for question in table(data_dir, "eval_questions"):
        sources, _, answer = retriever.answer(question["inputs"])
        yield question["question_id"], sources, answer, plain.judge(
            answer, question["ground_truth"]
        )


def deploy_best_run(data_dir):
    calls_by_run = group_rows(table(data_dir, "run_calls"), "run_id")
    candidates = []
    for run in table(data_dir, "experiment_runs"):
        size, overlap, k = settings = (
            run["chunk_size"],
            run["chunk_overlap"],
            run["num_chunks"],
        )
        score = mean(
            plain.parse_verdict(call["judge_reply"])[1]
            for call in calls_by_run[run["run_id"]]
        )
        is_valid = None not in settings and size > 1 and 0 <= overlap <= size and k >= 1
        if (run["task"], run["status"]) == ("qa", "FINISHED") and score and is_valid:
            candidates.append((-score, run["run_id"], settings))
    for _, run_id, settings in sorted(candidates)[:1]:
        for question, sources, _, answer in _answers(data_dir, *settings):
            yield question["question_id"], run_id, sources, answer


def answer_chat_messages(data_dir):
    for event, turn_count, hits in turns_with_hits(data_dir):
        sources = ""
        for rank, hit in enumerate(hits, start=1):
            quote = hit["chunk_text"].replace("\n", "\n > ")
            sources += f"\n  ### Source {rank}:\n\n  **Document: {hit['title']}**\n\n"
            sources += f"  > ...{quote}...\n\n\n  \n\n  {'=' * 112}\n    "
        digest = plain.sha256(sources)
        yield event["event_id"], event["session_id"], reply_from_hits(
            hits
        ), digest, turn_count


def summarize_large_survey(data_dir):
    for question, responses in plain.read_current_responses(data_dir).items():
        texts, n_levels, n_calls, input_tokens = (
            [row["response"] for row in responses],
            0,
            0,
            0,
        )
        while not n_levels or len(texts) > 1:
            input_tokens += sum(len(plain.tokens(text)) for text in texts)
            texts = [
                plain.excerpt(" ".join(texts[i : i + 20]))
                for i in range(0, len(texts), 20)
            ]
            n_levels = n_levels + 1
            n_calls = n_calls + len(texts)
        yield *question, len(responses), n_levels, n_calls, input_tokens, texts[0]
