"""Encoding and decoding with SentencePiece models that merge character pairs.

Merging is greedy, yet its result can be read off a table: every prefix of a word
has exactly one possible last token.  An automaton finds the tokens that end at a
place, and the one that fits is the one that may follow the last token of the
prefix before it.  The ids are then recovered from the end of the word backwards.

Characters that never meet within a piece separate words, which are encoded apart
and remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
#: Words and token pairs that a task remembers before it starts afresh.
MAX_REMEMBERED = 200_000
#: Texts whose ids are passed on at a time.
SLICE = 256
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def merged_blanks(n: int, lengths: set[int]) -> list[int]:
    """Lengths of the pieces that ``n`` blanks end in: the leftmost pair that makes a piece is merged first."""
    parts = [1] * n
    while True:
        at = next((i for i, pair in enumerate(zip(parts, parts[1:])) if sum(pair) in lengths), None)
        if at is None:
            return parts
        parts[at:at + 2] = [sum(parts[at:at + 2])]


class Vocabulary:
    """The pieces of a model, how each is put together, and the places where words end."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules, trained = model.normalizer_spec, model.trainer_spec
        scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
        blanks = {len(p) for p in self.ids if not p.strip(SPACE)}
        self.blank_runs = [merged_blanks(n, blanks) for n in range(max(blanks) + 1)]
        if (trained.model_type != trained.BPE or rules.precompiled_charsmap or not rules.add_dummy_prefix
                or rules.remove_extra_whitespaces or trained.treat_whitespace_as_suffix or len(self.bytes) != 256
                or self.blank_runs[-1] != [max(blanks)]
                or any(SPACE in p[1:] and p.strip(SPACE) for p in self.ids)):
            raise ValueError(f"{model_file} isn't a merge model with byte fallback that leaves the text as it is")
        self.surfaces = [bytes([self.bytes.index(i)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
                         else trained.unk_surface.encode() if p.type == UNKNOWN else b"" for i, p in enumerate(model.pieces)]
        self.blank_first = frozenset(i for p, i in self.ids.items() if p[0] == SPACE)
        # earlier merges first; runs of blanks are merged after everything else
        order = sorted((p for p in scores if len(p) > 1 and p.strip(SPACE)), key=lambda p: -scores[p])
        self.rank = {p: i for i, p in enumerate(order)}
        self.grown = {p: self.growth(p) for p in self.ids if p == SPACE or p.strip(SPACE)}
        self.word = self.word_pattern()

    def growth(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and at the right end of a piece while it is merged.

        Each is a list of (token, rank of the merge that takes it up).  None if
        merging its characters ends in several tokens.
        """
        parts = list(piece)
        left, right = [], []
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, len(self.rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                return None
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (piece, len(self.rank))], [*right, (piece, len(self.rank))]

    def word_pattern(self) -> str:
        """A pattern of words: characters are in one class if pieces join them, directly or through others."""
        joined: dict[str, set] = {}
        for piece in self.rank:
            group = set(piece.lstrip(SPACE))
            for other in {id(joined[c]): joined[c] for c in group if c in joined}.values():
                group |= other
            joined.update(dict.fromkeys(group, group))
        classes = {id(g): g for g in joined.values()}.values()
        runs = "|".join("[" + "".join(map(re.escape, sorted(g))) + "]+" for g in sorted(classes, key=len, reverse=True))
        return f"{SPACE}*(?:{runs}|[^{SPACE}])|{SPACE}+"


class Encoder(dict):
    """The ids of words, remembered."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.known = vocabulary
        self.fits: dict[tuple[str, str], bool] = {}
        self.find = re.compile(vocabulary.word, re.DOTALL).findall
        self.matches = ahocorasick.Automaton()
        for piece, grown in vocabulary.grown.items():
            if grown:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()

    def compatible(self, a: str, b: str) -> bool:
        """Whether ``b`` may follow ``a``: no merge across their border comes before those that complete them.

        Of equal merges, as in a row of equal characters, the leftmost comes first.
        """
        rank, last = self.known.rank, len(self.known.rank)
        right, left = iter(self.known.grown[a][1]), iter(self.known.grown[b][0])
        (x, x_taken), (y, y_taken) = next(right), next(left)
        while (across := rank.get(x + y, last)) == last or across >= x_taken or across > y_taken:
            if x_taken == y_taken == last:
                return True
            if x_taken <= y_taken:
                x, x_taken = next(right)
            else:
                y, y_taken = next(left)
        return False

    def tokens(self, word: str) -> list[str]:
        """The tokens of a word of known characters."""
        last: list[str | None] = [None] * len(word)
        for end, piece in self.matches.iter(word):
            start = end - len(piece) + 1
            if last[end] is None:
                if start:
                    pair = last[start - 1], piece
                    fits = self.fits.get(pair)
                    if fits is None:
                        if len(self.fits) > MAX_REMEMBERED:
                            self.fits.clear()
                        fits = self.fits[pair] = self.compatible(*pair)
                    if not fits:
                        continue
                last[end] = piece
        found, end = [], len(word)
        while end:
            found.append(last[end - 1])
            end -= len(found[-1])
        return found[::-1]

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids, rest = self.known.ids, word.lstrip(SPACE)
        blanks = len(word) - len(rest)
        if rest and rest[0] not in ids:  # a single character without a piece
            found = [self.known.bytes[b] for b in rest.encode()]
        else:
            tokens = self.tokens(SPACE * bool(blanks and rest) + rest)
            if blanks and rest:
                if tokens[0] == SPACE:
                    del tokens[0]
                else:
                    blanks -= 1
            found = [ids[t] for t in tokens]
        longest = len(self.known.blank_runs) - 1
        full, part = divmod(blanks, longest)
        runs = [ids[SPACE * n] for n in [longest] * full + self.known.blank_runs[part]]
        if len(self) > MAX_REMEMBERED:
            self.clear()
        value = self[word] = (*runs, *found)
        return value

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        words = self.find(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.__getitem__, words)))


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents`` (``doc_id, text``), without begin and end ids.

    Null and empty texts have no ids.  The model is read where the job is started.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.iloc[start:start + SLICE]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [np.array(encoder.encode(t), dtype="int32") for t in part["text"]]})

    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def join_surfaces(ids: list[int], surfaces: list[bytes], blank_first: frozenset[int]) -> str:
    """The text of a list of ids; a byte that is no part of a character becomes U+FFFD."""
    codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))
    text = b"".join(map(surfaces.__getitem__, ids)).decode("utf-8", "each_byte")
    # without the blank that encoding puts before every text
    first = next((i for i in ids if surfaces[i]), None)
    return text[1:] if first in blank_first else text


def decoder(model_file: str) -> Callable:
    """A column function from ids to their text; null gives null."""
    vocabulary = Vocabulary(model_file)
    surfaces, blank_first = vocabulary.surfaces, vocabulary.blank_first

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else join_surfaces(row, surfaces, blank_first) for row in ids], dtype=object)

    return decode
