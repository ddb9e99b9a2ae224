"""Token counts of texts under a byte-pair vocabulary, by a compiled finite-state transducer.

How a text splits into pieces is decided by adjacent pieces alone: a sequence is the tokenizer's own
when every two neighbours are what the merge rules make of their joined characters. So reading one more
character fixes the last piece of the text so far, from a bounded context, and changes the token count
by a known amount. Contexts are the states of a deterministic transducer, character by character, whose
transitions carry those amounts. They are compiled when a text first needs them.

No piece holds a space after another character, so every state before such a space leads to one and the
same state after it. A chunk of text therefore maps any state to a known count plus two open ends, and
chunk maps compose in any grouping: long texts are scanned chunk by chunk in bounded memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
CHUNK = 1 << 16
MOST_STATES = 300_000
MOST_WORDS = 400_000
_UNIT = re.compile(" +[^ ]*|^[^ ]+")


def read_vocabulary(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece byte-pair model that merges can make, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if not any(map(model.is_byte, ids)) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError(f"{model_file} needs byte fallback and no piece with a space after another character")
    return pieces


class _State(dict):
    """A context: the characters that a longer piece may still begin with, and for each place among them
    the piece that ends there and the token count up to it, less the present count. As a dictionary:
    for each next character the next state and the change of the count."""

    __slots__ = ("chars", "last", "count")


class Transducer:
    """Counts tokens of texts as the tokenizer with the given pieces and scores does."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.begins = {p[:n] for p in pieces for n in range(1, len(p))}
        self.follows = lru_cache(1 << 18)(lambda last, piece: self.merge(last + piece) == ([last, piece] if last else [piece]))
        self.words: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state("", ("",), (0,))

    def _state(self, chars: str, last: tuple, count: tuple) -> _State:
        state = self.states.get((chars, last, count))
        if state is None:
            state = self.states[chars, last, count] = _State()
            state.chars, state.last, state.count = chars, last, count
        return state

    def merge(self, text: str) -> list[str]:
        """The merge rules applied as they stand: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while True:
            found = [(-self.pieces[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _compile(self, state: _State, char: str) -> tuple[_State, int]:
        chars = state.chars + char
        for at, last in enumerate(state.last):
            piece = chars[at:]
            if last is not None and (len(piece) == 1 or piece in self.pieces) and self.follows(last, piece):
                break
        change = state.count[at] + (1 if piece in self.pieces else len(piece.encode()))
        # Only places from which a piece may still go on tell one context from another.
        goes_on = [chars[i:] in self.begins for i in range(len(chars))] + [True]
        keep = goes_on.index(True)
        ends = [(p, n - change) if on else (None, 0) for on, p, n in zip(goes_on, (*state.last, piece), (*state.count, change))]
        last, count = zip(*ends[keep:])
        state[char] = self._state(chars[keep:], last, count), change
        return state[char]

    def count_word(self, word: str) -> int:
        """Tokens of a space and ``word``; the word may itself begin with spaces, but holds no others."""
        if len(self.states) > MOST_STATES:
            self._reset()
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        state, total = self.start, 0
        for char in SPACE + word.replace(" ", SPACE):
            state, change = state.get(char) or self._compile(state, char)
            total += change
        if len(word) < 64:
            self.words[word] = total
        return total

    def count_words(self, words: list[str]) -> int:
        known = self.words.get
        return sum(n if (n := known(w)) is not None else self.count_word(w) for w in words)

    def chunk_map(self, text: str) -> tuple[str, int | None, str]:
        """What ``text`` does to any state before it: an open begin, the tokens between, an open end.
        A text without an inner word begin is all open: its count is None."""
        first = re.search("[^ ] ", text)
        if not first:
            return text, None, ""
        begin, end = first.start() + 1, len(text.rstrip(" "))
        # The last unit begins at the first of the last spaces that follow another character.
        last = end if end < len(text) else text.rfind(" ") + 1 - (len(text[: text.rfind(" ") + 1]) - len(text[: text.rfind(" ") + 1].rstrip(" ")))
        inner = text[begin:last]
        words = [u[1:] for u in _UNIT.findall(inner)] if "  " in inner else inner.split(" ")[1:]
        return text[:begin], self.count_words(words), text[last:]

    def compose(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two adjacent chunks."""
        if a[1] is None and b[1] is None:
            return self.chunk_map(a[0] + b[0])
        if a[1] is None:
            head, n, tail = self.chunk_map(a[0] + b[0])
            return (head, b[1], b[2]) if n is None else (head, n + self.count_units(tail) + b[1], b[2])
        head, n, tail = self.chunk_map(a[2] + b[0])
        if b[1] is None:
            return (a[0], a[1], head) if n is None else (a[0], a[1] + self.count_units(head) + n, tail)
        return a[0], a[1] + self.count_units(a[2] + b[0]) + b[1], b[2]

    def count_units(self, text: str) -> int:
        """Tokens of text that begins with a space."""
        return self.count_words([u[1:] for u in _UNIT.findall(text)])

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, n, tail = maps[0]
        return self.count_units(head) + (n or 0) + self.count_units(tail)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Token counts of whole texts, without begin, end or other added tokens.

    The model file is read where the job starts; its pieces, whose number the vocabulary bounds, are
    broadcast. Null and empty texts have no tokens; repeated rows are counted each; no rows give none.
    Returns doc_id, n_bytes (UTF-8) and n_tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"pieces": read_vocabulary(model_file)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "compiled" not in shared.value:  # a worker keeps what it has compiled for its next tasks
            shared.value["compiled"] = Transducer(shared.value["pieces"])
        transducer = shared.value["compiled"]
        for batch in batches:
            sizes = pa.compute.binary_length(pa.compute.fill_null(batch["text"], "")).cast(pa.int64())
            counts = pa.array([transducer.count(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
