"""Fast, exact tokenizer ids for many texts: each distinct word is encoded once."""

from __future__ import annotations

import os
import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_CHUNKS = 600_000  # also the most pieces
WORDS_AT_ONCE = 50

# Letters here are those of Latin-1: no normalisation turns one into a letter and a separate mark. An apostrophe is in no
# class, as tokenizers treat some letters after it as an ending. A zero byte ends each chunk.
PIECE = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+|\n)|\0")
UNSPLIT = r"[^ -&(-~À-ÖØ-öø-ÿ\n]|\n\n"
PROBE, PROBE_ENDS = "ab12,.\ncd;é7", {2, 4, 6, 7, 9, 10, 11, 12}

_ENCODERS: dict[str, "ChunkEncoder"] = {}


class _Learned(dict):
    """Text to code, and the ids of each code; an unknown text gets the next code and waits to be encoded."""

    def __init__(self):
        super().__init__()
        self.waiting: list[str] = []
        self.ids = np.empty(0, np.uint32)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)

    def codes(self, texts: list[str]) -> np.ndarray:
        codes = np.fromiter(map(self.get, texts, repeat(-1)), np.int64, len(texts))
        unknown = np.flatnonzero(codes < 0)
        if len(unknown):
            found = [texts[at] for at in unknown.tolist()]
            new = list(dict.fromkeys(found))
            self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
            self.waiting += new
            codes[unknown] = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        return codes

    def learn(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Take the ids of the waiting texts, in their order."""
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.waiting = []

    def ids_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all codes in a row, and how many each has."""
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.starts[codes] - ends + lengths, lengths) + np.arange(total)], lengths


class ChunkEncoder:
    """Ids of texts under one tokenizer file, without special tokens being added.

    Tokenizers that split words at white space never join text across a single
    space, so a text's ids are those of its chunks, each with its leading
    space.  Where a space touches other white space that does not hold, and
    the whole text is encoded instead.  If the tokenizer also parts letters,
    digits and signs, a new chunk's ids are put together from those of its
    pieces, of which there are fewer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        rule = self.tokenizer.pre_tokenizer
        ends = {at for _, span in rule.pre_tokenize_str(PROBE) for at in span} if rule else set()
        self.comma = self._encode([","])[0]
        self.parts_signs = PROBE_ENDS <= ends and len(self.comma) == 1
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsplit = "|".join([UNSPLIT, *added])
        self.pieces = _Learned()
        self._clear()

    def _clear(self) -> None:
        self.chunks, self.touching = _Learned(), np.empty(0, bool)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_encode`, for words and numbers: many at a time, with a comma after each."""
        ids, _ = self._encode([",".join(words[at:at + WORDS_AT_ONCE]) + "," for at in range(0, len(words), WORDS_AT_ONCE)])
        commas = ids == self.comma[0]
        if commas.sum() != len(words):  # a tokenizer that keeps some commas within numbers
            return self._encode(words)
        return ids[~commas], np.diff(np.flatnonzero(commas), prepend=-1) - 1

    def _learn_pieces(self) -> None:
        new = self.pieces.waiting
        is_word = np.fromiter((p[-1].isalnum() for p in new), bool, len(new))
        for chosen, encode in ((is_word, self._encode_words), (~is_word, self._encode)):
            self.pieces.learn(*encode([new[at] for at in np.flatnonzero(chosen).tolist()]))
        # The ids of words came first, but codes follow the order in which the pieces were met.
        known = len(self.pieces) - len(new)
        place = known + np.argsort(np.argsort(~is_word, kind="stable"))
        self.pieces.starts[known:], self.pieces.lengths[known:] = self.pieces.starts[place], self.pieces.lengths[place]

    def _put_together(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_encode`, for chunks that can be split, from the ids of their pieces."""
        if len(self.pieces) > CACHED_CHUNKS:
            self.pieces = _Learned()
        end = self.pieces.codes(["\0"])[0]
        codes = self.pieces.codes(PIECE.findall("".join([c + "\0" for c in chunks])))
        if self.pieces.waiting:
            self._learn_pieces()
        self.pieces.lengths[end] = 0  # it only marks where a chunk ends
        ids, lengths = self.pieces.ids_of(codes)
        return ids, np.diff(np.cumsum(lengths)[codes == end], prepend=0)

    def _learn(self) -> None:
        new = self.chunks.waiting
        if not new:
            return
        whole = np.ones(len(new), bool)
        if self.parts_signs:
            whole = pc.match_substring_regex(pa.array(new, pa.large_string()), self.unsplit).to_numpy(zero_copy_only=False)
        lengths = np.empty(len(new), np.int64)
        split_ids, lengths[~whole] = self._put_together([new[at] for at in np.flatnonzero(~whole).tolist()])
        whole_ids, lengths[whole] = self._encode([new[at] for at in np.flatnonzero(whole).tolist()])
        ids, of_whole = np.empty(int(lengths.sum()), np.uint32), np.repeat(whole, lengths)
        ids[of_whole], ids[~of_whole] = whole_ids, split_ids
        touching = [c[:1] == " " and (len(c) == 1 or c[1].isspace()) for c in new]
        self.touching = np.concatenate([self.touching, np.array(touching, bool)])
        self.chunks.learn(ids, lengths)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as an array of ``uint32``."""
        if not texts:
            return []
        if len(self.chunks) > CACHED_CHUNKS:
            self._clear()
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        chunks, first = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        different = [" " + c for c in chunks.dictionary.to_numpy(zero_copy_only=False)]
        codes = self.chunks.codes(different)[chunks.indices.to_numpy()]
        codes[first[:-1]] = self.chunks.codes([text.split(" ", 1)[0] for text in texts])
        self._learn()
        ids, lengths = self.chunks.ids_of(codes)
        ends = np.cumsum(lengths)[first[1:] - 1]
        out = np.split(ids, ends[:-1])
        for at in np.flatnonzero(np.logical_or.reduceat(self.touching[codes], first[:-1])):
            out[at] = self._encode([texts[at]])[0]
        return out


def encoder(path: str) -> ChunkEncoder:
    """The process's encoder for a tokenizer file; kept between batches with what it has learned."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]
