"""SentencePiece encoding and decoding as a shortest path through a weighted finite-state transducer.

A model file is compiled once per worker into a transducer of three parts: the normaliser's rewriting rules, the
pieces as a trie, and a byte loop for characters without a piece.  Composing it with an input gives a lattice
whose states are positions and whose arcs are pieces.  The model's kind says what an arc weighs:

* unigram models: the piece's negative log probability;
* byte-pair models: nothing if merging the characters of the piece and the one before it by score gives back exactly
  these two, and infinity if not.

The shortest path in the tropical semiring is then what SentencePiece itself finds for either kind, with the same ids.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

#: Encoded words, and pairs of pieces, that a worker remembers at most.  Texts hold few different pairs, but each
#: takes long to judge, so there is room for nearly all.
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 400_000
#: Longer words are encoded each time.
REMEMBERED_CHARS = 64

#: What an unknown character costs a unigram model beyond its least likely piece, and how it is decoded.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "


def encoded_documents(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Every row of ``documents`` as piece ids, and whether decoding them gives the text back."""
    encoded = encode_and_decode(read_table(spark, tables, "documents"), model_path or default_model_path())
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "lossless")


def default_model_path() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``lossless`` of every row of ``docs``.

    ``piece_ids`` are the ids of the whole text without begin or end marks, as SentencePiece gives
    them for the model at ``model_path``, a path that every worker can read.  ``lossless`` tells
    whether decoding the ids gives the text back; it is false for texts that the normaliser changes and for
    those that hold ``▁`` itself, which decodes as a space.  Null and empty texts have no ids and are lossless.  Repeated rows and
    null ids each get a row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model_path)
        for batch in batches:
            # One row at a time, so that a batch of very long texts is never held encoded as a whole.
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [transducer.encode(text) for text in texts]
                lossless = [transducer.decode(found) == text for found, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(lossless)],
                    names=["doc_id", "piece_ids", "lossless"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, piece_ids array<int>, lossless boolean")


@lru_cache(maxsize=2)
def compiled(model_path: str) -> Transducer:
    """The transducer of a model file, compiled once in each worker."""
    return Transducer(model_path)


class Remembered(dict):
    """Results of ``find`` for the keys asked for last, at most ``limit``.

    When half of them are new, the older half goes, except for what was asked for again.
    """

    def __init__(self, find: Callable, limit: int):
        self.find, self.limit, self.older = find, limit, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class Normaliser:
    """Rewrites a text as a model asks for: longest rule first, then white space as ``▁``."""

    def __init__(self, rules: Mapping[str, str], leading_space: bool, single_spaces: bool):
        self.rules, self.leading_space, self.single_spaces = rules, leading_space, single_spaces
        self.longest: dict[str, int] = {}
        for found in rules:
            self.longest[found[0]] = max(len(found), self.longest.get(found[0], 0))

    def __call__(self, text: str) -> str:
        if self.rules and not self.longest.keys().isdisjoint(text):
            text = "".join(self._rewritten(text))
        if self.single_spaces:
            text = re.sub("  +", " ", text.strip(" "))
        if not text:
            return ""
        text = (SPACE if self.leading_space else "") + text.replace(" ", SPACE)
        return text.rstrip(SPACE) if self.single_spaces else text

    def _rewritten(self, text: str) -> Iterator[str]:
        at = 0
        while at < len(text):
            for size in range(self.longest.get(text[at], 0), 0, -1):
                found = self.rules.get(text[at : at + size])
                if found is not None and at + size <= len(text):
                    yield found
                    break
            else:
                size = 1
                yield text[at]
            at += size


class Transducer:
    """Encodes texts to piece ids and decodes ids to text."""

    def __init__(self, model_path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        with open(model_path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec, kind = model.normalizer_spec, model.trainer_spec
        if kind.model_type not in (kind.UNIGRAM, kind.BPE):
            raise ValueError("only unigram and byte-pair models can be compiled")
        if kind.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("only models that mark white space before a word can be compiled")
        rules = sentencepiece.SentencePieceNormalizer(model_file=model_path).decompile() if spec.precompiled_charsmap else ()
        self.normalise = Normaliser(dict(rules), spec.add_dummy_prefix, spec.remove_extra_whitespaces)

        self.pieces = [piece.piece for piece in model.pieces]
        of_type = lambda wanted: [i for i, piece in enumerate(model.pieces) if piece.type == wanted]
        types = sentencepiece_model_pb2.ModelProto.SentencePiece
        if of_type(types.USER_DEFINED):
            raise ValueError("models with pieces that users defined can't be compiled")
        self.unknown_id = of_type(types.UNKNOWN)[0]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in of_type(types.BYTE)} if kind.byte_fallback else {}
        self.byte_values = {i: value for value, i in self.byte_ids.items()}
        self.silent = set(of_type(types.CONTROL))
        self.ids = {self.pieces[i]: i for i in of_type(types.NORMAL)}
        self.scores = {piece: model.pieces[i].score for piece, i in self.ids.items()}
        self.parts = next((parts for parts in _PARTS if all(parts.findall(piece) == [piece] for piece in self.ids)), None)
        if self.parts is None:
            raise ValueError("only models whose pieces do not cross white space can be compiled")
        self.longest = max(map(len, self.ids))
        self.merges = kind.model_type == kind.BPE
        if not self.merges and max(self.scores.values()) > 0:
            raise ValueError("the scores of a unigram model must be log probabilities")
        #: Weights of the arcs of a unigram model.
        self.weights = {piece: -score for piece, score in self.scores.items()}
        self.unknown_weight = UNKNOWN_PENALTY - min(self.scores.values())
        self.trie: dict = {}
        for piece in self.ids:
            if self.merges and self._merged(piece) != [piece]:
                continue  # merging never forms it
            node = self.trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = piece
        self.words = Remembered(self._word_ids, REMEMBERED_WORDS)
        self.follows = Remembered(self._apart, REMEMBERED_PAIRS)

    def encode(self, text: str) -> list[int]:
        """Ids of the shortest path for ``text``, part by part: no piece crosses their borders, so they are independent."""
        ids: list[int] = []
        known = self.words
        for word in self.parts.findall(self.normalise(text)):
            ids += known[word] if len(word) <= REMEMBERED_CHARS else self._word_ids(word)
        if not self.byte_ids and self.unknown_id in ids:  # a run of unknown characters is one piece
            ids = [i for value, run in groupby(ids) for i in ([value] if value == self.unknown_id else run)]
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``: pieces and runs of bytes, without the leading space."""
        parts, run = [], bytearray()
        for i in ids:
            if i in self.byte_values:
                run.append(self.byte_values[i])
                continue
            if run:
                parts.append(run.decode("utf-8", "replace"))
                run.clear()
            if i not in self.silent:
                parts.append(UNKNOWN_TEXT if i == self.unknown_id else self.pieces[i])
        parts.append(run.decode("utf-8", "replace"))
        text = "".join(parts)
        if self.normalise.leading_space or self.normalise.single_spaces:
            text = text.removeprefix(SPACE)
        return text.replace(SPACE, " ")

    def _word_ids(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self._shortest_path(word):
            found = self.ids.get(piece)
            if found is not None:
                ids.append(found)
            else:
                ids += [self.byte_ids[b] for b in piece.encode("utf-8")] if self.byte_ids else [self.unknown_id]
        return tuple(ids)

    def _shortest_path(self, word: str) -> list[str]:
        """Pieces on the path of least weight through the lattice of ``word``."""
        last = self._merged_path(word) if self.merges else self._lightest_path(word)
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _merged_path(self, word: str) -> dict[int, str]:
        """The last piece before each position reached in a byte-pair model, until the end is.

        Only one path of finite weight leads to a position, so the piece before it is known there and any order will
        do.  The longest piece is tried first; an arc's weight is looked up when its turn comes.
        """
        pieces_at, follows = self._pieces_at, self.follows
        end, last = len(word), {0: ""}
        at, untried = 0, pieces_at(word, 0)
        earlier: list[tuple[int, list[str]]] = []
        while True:
            while not untried:
                at, untried = earlier.pop()
            piece = untried.pop()
            to = at + len(piece)
            if to in last or (at and not follows[last[at], piece]):
                continue
            last[to] = piece
            if to == end:
                return last
            earlier.append((at, untried))
            at, untried = to, pieces_at(word, to)

    def _lightest_path(self, word: str) -> dict[int, str]:
        """The last piece before each position reached in a unigram model, until the end is.

        The lightest open path goes on first; of several the one that got furthest, and then the one with the longer
        last piece.
        """
        weights, unknown = self.weights, self.unknown_weight
        end, last = len(word), {0: ""}
        open_paths: list[tuple[float, int, int, str]] = []
        at, so_far = 0, 0.0
        while at < end:
            for piece in self._pieces_at(word, at):
                heapq.heappush(open_paths, (so_far + weights.get(piece, unknown), -at - len(piece), at, piece))
            while -open_paths[0][1] in last:
                heapq.heappop(open_paths)
            so_far, to, _, piece = heapq.heappop(open_paths)
            at = -to
            last[at] = piece
        return last

    def _pieces_at(self, word: str, at: int) -> list[str]:
        """The pieces that ``word`` has at a position, shortest first, and the character itself if it is none."""
        node = self.trie.get(word[at], _NO_PIECES)
        found = [word[at]]
        for character in word[at + 1 : at + self.longest]:
            node = node.get(character)
            if node is None:
                break
            if "" in node:
                found.append(node[""])
        return found

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of both pieces gives exactly these two pieces."""
        return self._merged("".join(pair)) == [*pair]

    def _merged(self, text: str) -> list[str]:
        """``text`` after joining its best-scored neighbours, leftmost first, until none is a piece."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            joined = [scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -float("inf"):
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


_NO_PIECES: dict = {}
_LETTERS, _SIGNS = "[A-Za-z]", r"[\x00-@\[-`{-\x7F]"
#: How texts come apart, finest first: also between ASCII letters and other ASCII characters, or at white space only.
_PARTS = [
    re.compile(f"{SPACE}*(?:(?:{_LETTERS}++|{_SIGNS}++)(?![^\\x00-\\x7F{SPACE}])|[^{SPACE}]+)|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
]
