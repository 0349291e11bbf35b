"""Deobfuscate leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each input character has up to four *arcs*: keep it, replace it with one of two letters that it
resembles, or drop it. The Viterbi algorithm finds the lowest-cost path through this lattice, where
the cost is the edit cost plus the cost of the output under a character 4-gram model.

Texts are encoded into one *buffer* of code points, with NUL padding around each. All paths converge
after three unambiguous characters, so the lattice splits into many short spans, which are decoded
as a batch. A long span is decoded separately and carries its survivor paths from one section of a
long buffer to the next, so section boundaries never affect the result.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np

from askfolio.llm.batches import ragged_range

ORDER = 4
SYMBOL_BITS = 5
N_GRAMS = 1 << SYMBOL_BITS * ORDER
PADDING_LENGTH = 6

# The letters that a character may stand for in leetspeak.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
    "€": "e",
}

# The model's alphabet is the 26 letters, these three classes, and three buckets for other scripts.
_SPACE = 26
_MARK = 27
_DIGIT = 28
_OTHER_LETTER = 29
_N_SYMBOLS = 1 << SYMBOL_BITS
_STATE_BITS = SYMBOL_BITS * (ORDER - 1)

# Costs are negative log-probabilities in hundredths.
_COST_UNIT = 100
_COST_BITS = 24
_HOMOGLYPH_COST = 150
_DOUBLED_COST = 800
_ELONGATION_COST = 100
_SPACED_COST = 0
_SPACED_BREAK_COST = 300
_SPLIT_COST = 300
NO_ARC = -1
KEEP, DROP = 0, 3

_MAX_SPACING = 3
_DROPPED_CODE_POINT = 0xFFFFFFFF
# Limit the length of batched spans, since a batch takes as many steps as its longest span.
_MAX_SHORT_SPAN = 96
SECTION = 1 << 20
# A character's arcs depend on fewer than this many characters to either side.
_CONTEXT_MARGIN = 24
# Splitting at these positions does not affect Unicode normalization or lowercasing.
_SAFE_SPLIT_PATTERN = re.compile(
    r"\s|(?<=[0-9A-Za-z\u4e00-\u9fff])[0-9A-Za-z\u4e00-\u9fff]"
)


def encode_texts(texts: Sequence[str | None]) -> np.ndarray:
    """Encode texts as one buffer of lowercased NFKC code points, with padding around each text."""
    return _code_points(
        ("\0" * PADDING_LENGTH).join(
            ["", *(_normalize_text(text or "") for text in texts), ""]
        )
    )


def encode_sections(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Yield the encoded buffer. A single long text is encoded in sections of bounded length."""
    if len(texts) != 1 or len(text := texts[0] or "") <= SECTION:
        yield encode_texts(texts)
        return
    start = 0
    yield np.zeros(PADDING_LENGTH, np.uint32)
    while start < len(text):
        split_match = _SAFE_SPLIT_PATTERN.search(text, start + SECTION // 2)
        end = split_match.start() if split_match else len(text)
        yield from split_into_sections(_code_points(_normalize_text(text[start:end])))
        start = end
    yield np.zeros(PADDING_LENGTH, np.uint32)


def split_into_sections(buffer: np.ndarray) -> list[np.ndarray]:
    return np.split(buffer, range(SECTION, len(buffer), SECTION))


def decode_texts(buffer: np.ndarray) -> list[str]:
    return buffer.tobytes().decode("utf-32-le").split("\0" * PADDING_LENGTH)[1:-1]


def text_start_offsets(buffer: np.ndarray) -> np.ndarray:
    """Return the offset at which each text's leading padding starts."""
    return np.flatnonzero(buffer == 0)[:-PADDING_LENGTH:PADDING_LENGTH]


def is_alphanumeric(buffer: np.ndarray) -> np.ndarray:
    symbols = _symbols(buffer)
    return (symbols != _SPACE) & (symbols != _MARK)


def character_ngram_ids(sections: Iterable[np.ndarray]) -> np.ndarray:
    """Return the ID, below ``N_GRAMS``, of each 4-gram ending after the buffer's leading padding."""
    symbols = np.concatenate([_symbols(section) for section in sections])[
        PADDING_LENGTH - ORDER + 1 :
    ]
    ngrams = symbols[: 1 - ORDER].astype(np.int32)
    for offset in range(1, ORDER):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[offset : len(ngrams) + offset]
    return ngrams


class Lattice:
    """The candidate arcs for each character of a buffer, which must not start or end in a word."""

    def __init__(self, buffer: np.ndarray):
        self._line = buffer
        self._symbols = _symbols(buffer)
        replacements = _homoglyph_table()[:, 0].take(buffer, mode="clip")
        is_homoglyph = replacements > 0
        canonical = np.where(is_homoglyph, replacements, buffer)
        self._drop_costs = _drop_costs(canonical, self._symbols, is_homoglyph)
        self._choices = np.flatnonzero(is_homoglyph | (self._drop_costs != NO_ARC))

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of spans covering ambiguous positions and their right context."""
        if not len(ambiguous := self._choices):
            return ambiguous, ambiguous
        span_breaks = np.flatnonzero(np.diff(ambiguous) >= ORDER)
        return (
            ambiguous[np.append(0, span_breaks + 1)],
            ambiguous[np.append(span_breaks, -1)] + ORDER,
        )

    def arcs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point and edit cost of each arc, with one row per position."""
        candidates = np.zeros((len(positions), 4), np.uint32)
        candidates[:, KEEP] = self._line[positions]
        candidates[:, 1:DROP] = _homoglyph_table().take(
            self._line[positions], axis=0, mode="clip"
        )
        edit_costs = np.where(
            candidates > 0, np.int16(_HOMOGLYPH_COST), np.int16(NO_ARC)
        )
        edit_costs[:, DROP] = self._drop_costs[positions]
        edit_costs[:, KEEP] = _SPACED_BREAK_COST * (
            self._drop_costs[positions] == _SPACED_COST
        )
        return candidates, edit_costs

    def contexts(self, starts: np.ndarray) -> np.ndarray:
        """Return each span's initial state: the three unambiguous symbols that precede it."""
        states = np.zeros_like(starts)
        for offset in range(ORDER - 1, 0, -1):
            states = states << SYMBOL_BITS | self._symbols[starts - offset]
        return states


class CharacterModel:
    """A character 4-gram model with Witten-Bell smoothing, built from dense 4-gram counts."""

    def __init__(self, counts: np.ndarray):
        probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for order in range(1, ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
            n_distinct = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            total = ngram_counts.sum(axis=-1, keepdims=True)
            probabilities = (ngram_counts + n_distinct * probabilities) / (
                total + n_distinct
            )
        self.costs = (
            np.rint(-np.log(probabilities) * _COST_UNIT).astype(np.int16).ravel()
        )

    def restore_texts(self, texts: Sequence[str | None]) -> list[str]:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        return decode_texts(np.concatenate(list(self.restore(encode_sections(texts)))))

    def restore(self, sections: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the deobfuscated buffer in chunks. Section boundaries do not affect the result."""
        overlap = margin = np.zeros(_CONTEXT_MARGIN, np.uint32)
        for section in chain(sections, [margin]):
            buffer = np.concatenate([overlap, section])
            overlap = buffer[-2 * _CONTEXT_MARGIN :].copy()
            cursor = _CONTEXT_MARGIN
            stop = len(buffer) - _CONTEXT_MARGIN
            if stop <= cursor:
                continue
            buffer[[0, -1]] = 0
            lattice = Lattice(buffer)
            starts, ends = lattice.stretches()
            is_short = (
                (starts >= cursor) & (ends <= stop) & (ends - starts <= _MAX_SHORT_SPAN)
            )
            is_long = (starts < stop) & (ends > cursor) & ~is_short

            restored = buffer.copy()
            positions, decoded = self._best_readings(
                lattice, starts[is_short], ends[is_short]
            )
            restored[positions] = decoded
            for start, end in zip(starts[is_long], ends[is_long]):
                if start >= cursor:
                    yield _remove_dropped(restored[cursor:start])
                    paths = _ViterbiPaths(self.costs, int(lattice.contexts(start)))
                paths.advance(
                    *lattice.arcs(np.arange(max(start, cursor), min(end, stop)))
                )
                if end <= stop:
                    yield from paths.cheapest()
                cursor = min(end, stop)
            yield _remove_dropped(restored[cursor:stop])

    def _best_readings(
        self, lattice: Lattice, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode complete spans and return their positions and the code point chosen for each."""
        positions = ragged_range(starts, ends - starts)
        contexts = lattice.contexts(starts)
        candidates, edit_costs = lattice.arcs(positions)
        arcs = self.best_arcs(_symbols(candidates), edit_costs, ends - starts, contexts)
        candidates[:, DROP] = _DROPPED_CODE_POINT
        return positions, candidates[np.arange(len(positions)), arcs]

    def best_arcs(
        self,
        symbols: np.ndarray,
        edit_costs: np.ndarray,
        lengths: np.ndarray,
        contexts: np.ndarray,
    ) -> np.ndarray:
        """Run Viterbi decoding on a batch of concatenated lattices and return each row's best arc.

        ``symbols`` and ``edit_costs`` have one row per character and one column per arc. ``lengths``
        and ``contexts`` give each lattice's row count and three preceding symbols. A hypothesis is
        a lattice, its last three symbols and a cost; only the cheapest per lattice and state is kept.
        """
        row_offsets = np.cumsum(lengths) - lengths
        lattice_ids, states, costs = (
            np.arange(len(lengths)),
            contexts,
            np.zeros_like(contexts),
        )
        active, backpointers = lattice_ids, []
        for step in range(lengths.max(initial=0)):
            rows = row_offsets[lattice_ids] + step
            parents, arcs = np.nonzero(edit_costs.take(rows, axis=0) != NO_ARC)
            rows, lattice_ids, states = (
                rows[parents],
                lattice_ids[parents],
                states[parents],
            )
            ngrams = states << SYMBOL_BITS | symbols[rows, arcs]
            is_emitted = arcs != DROP
            costs = (
                costs[parents]
                + edit_costs[rows, arcs]
                + self.costs[ngrams] * is_emitted
            )
            has_next = lengths[lattice_ids] > step + 1
            states = (
                np.where(is_emitted, ngrams & (1 << _STATE_BITS) - 1, states) * has_next
            )

            keys = lattice_ids << _STATE_BITS | states
            order = np.argsort(keys << _COST_BITS | costs, kind="stable")
            best = order[np.diff(keys[order], prepend=-1) != 0]
            backpointers.append(
                (rows[best], arcs[best], active[parents[best]], has_next[best])
            )
            active = np.flatnonzero(has_next[best])
            lattice_ids, states, costs = (
                array[best[active]] for array in (lattice_ids, states, costs)
            )

        best_path = np.zeros(len(symbols), np.int64)
        traceback_indices = np.zeros(0, np.int64)
        for rows, arcs, parents, has_next in reversed(backpointers):
            traceback_indices = np.concatenate(
                [traceback_indices, np.flatnonzero(~has_next)]
            )
            best_path[rows[traceback_indices]] = arcs[traceback_indices]
            traceback_indices = parents[traceback_indices]
        return best_path


class _ViterbiPaths:
    """The lowest-cost path to each state of one span. Ties are broken as in ``best_arcs``.

    Each path stores its text as a linked list of short chunks, so paths share common prefixes.
    """

    def __init__(self, ngram_costs: np.ndarray, initial_state: int):
        self._gram_costs = memoryview(ngram_costs)
        self._survivors: dict[int, tuple[int, str, tuple | None]] = {
            initial_state: (0, "", None)
        }

    def advance(self, candidates: np.ndarray, edit_costs: np.ndarray) -> None:
        for start in range(0, len(candidates), _MAX_SHORT_SPAN):
            chunk = slice(start, start + _MAX_SHORT_SPAN)
            columns = candidates[chunk], _symbols(candidates[chunk]), edit_costs[chunk]
            for row in zip(*(column.tolist() for column in columns)):
                self._step([arc for arc in zip(range(4), *row) if arc[-1] != NO_ARC])
            self._survivors = {
                state: (cost, "", (prefix, text))
                for state, (cost, text, prefix) in self._survivors.items()
            }

    def cheapest(self) -> Iterator[np.ndarray]:
        chunks, (_, _, prefix) = [], min(self._survivors.values())
        while prefix:
            prefix, text = prefix
            chunks.append(text)
        chunks.reverse()
        step = SECTION // _MAX_SHORT_SPAN + 1
        return (
            _code_points("".join(chunks[i : i + step]))
            for i in range(0, len(chunks), step)
        )

    def _step(self, arcs: list[tuple[int, int, int, int]]) -> None:
        next_survivors = {}
        for state, (cost, text, prefix) in sorted(self._survivors.items()):
            for arc, code_point, symbol, edit_cost in arcs:
                next_state, total_cost = state, cost + edit_cost
                if arc != DROP:
                    ngram = state << SYMBOL_BITS | symbol
                    next_state = ngram & (1 << _STATE_BITS) - 1
                    total_cost = total_cost + self._gram_costs[ngram]
                if (
                    next_state not in next_survivors
                    or total_cost < next_survivors[next_state][0]
                ):
                    next_survivors[next_state] = (
                        total_cost,
                        text if arc == DROP else text + chr(code_point),
                        prefix,
                    )
        self._survivors = next_survivors


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower().replace("\0", " ")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _remove_dropped(decoded: np.ndarray) -> np.ndarray:
    return decoded[decoded != _DROPPED_CODE_POINT]


def _drop_costs(
    buffer: np.ndarray, symbols: np.ndarray, is_homoglyph: np.ndarray
) -> np.ndarray:
    """Return the cost of dropping each character, or ``NO_ARC`` where it cannot be dropped.

    Homoglyphs in ``buffer`` are already mapped to their closest letter, so ``0o0`` is a repetition.
    """
    in_word = ((symbols != _SPACE) & (symbols != _MARK)) | is_homoglyph
    costs = np.full(len(buffer), NO_ARC, np.int16)

    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    word_starts = boundaries[::2]
    word_ends = boundaries[1::2] - 1
    is_single_char = word_starts == word_ends
    prev_ends = word_ends[:-1]
    next_starts = word_starts[1:]
    gap_widths = next_starts - prev_ends - 1
    is_split = (gap_widths == 1) & (symbols[prev_ends + 1] == _MARK)
    costs[prev_ends[is_split] + 1] = _SPLIT_COST
    is_spaced = is_single_char[:-1] & is_single_char[1:] & (gap_widths <= _MAX_SPACING)
    # Two single letters in a row are common in plain text; three or more are not.
    neighbors = np.pad(is_spaced, 1)
    is_spaced &= neighbors[:-2] | neighbors[2:]
    costs[ragged_range(prev_ends[is_spaced] + 1, gap_widths[is_spaced])] = _SPACED_COST

    repeats = np.flatnonzero((buffer[1:] == buffer[:-1]) & in_word[1:]) + 1
    is_elongated = (buffer[repeats - 2] == buffer[repeats]) | (
        buffer[repeats + 1] == buffer[repeats]
    )
    costs[repeats] = np.where(is_elongated, _ELONGATION_COST, _DOUBLED_COST)
    costs[next_starts[is_spaced & (buffer[prev_ends] == buffer[next_starts])]] = (
        _DOUBLED_COST
    )
    return costs


def _symbols(buffer: np.ndarray) -> np.ndarray:
    return _symbol_table().take(buffer, mode="clip")


@cache
def _symbol_table() -> np.ndarray:
    def to_symbol(character: str) -> int:
        if character.isspace() or character == "\0":
            return _SPACE
        if not character.isalpha():
            return _DIGIT if character.isdigit() else _MARK
        base = unicodedata.normalize("NFD", character)[0]
        if "a" <= base <= "z":
            return ord(base) - ord("a")
        return _OTHER_LETTER + ord(character) % (_N_SYMBOLS - _OTHER_LETTER)

    return np.array(
        [to_symbol(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


@cache
def _homoglyph_table() -> np.ndarray:
    """Map each code point to its candidate letters, or 0. The last row covers higher code points."""
    table = np.zeros((max(map(ord, HOMOGLYPHS)) + 2, 2), np.uint8)
    for character, letters in HOMOGLYPHS.items():
        table[ord(character), : len(letters)] = list(letters.encode())
    return table
