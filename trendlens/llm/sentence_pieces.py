"""Exact encoding by merge-type SentencePiece models, by backtracking, and decoding.

Such a model joins neighbouring pieces, best score first and leftmost among
equals, until no join gives a known piece. Instead of joining, the encoder walks
through the text from the left:

1. An Aho-Corasick automaton finds the pieces that start at each place. The
   longest is tried first.
2. A piece may follow another only if joining their characters anew gives these
   two pieces back. A sequence in which every neighbouring pair passes this check
   is the model's own result, and there is only one.
3. If no piece fits, the last one is taken back for a shorter one, and a bitfield
   marks the place it ended at as a dead end, so that no place fails twice.

Inside a piece, space marks come first, and letters never stand next to other
signs. So no join crosses the places where a text changes between these, and it is
cut there. Short cuttings are remembered with their ids.

Results equal those of the ``sentencepiece`` library for models that leave texts
as they are (no character map, a space mark put before the text, unknown signs as
bytes). A null text counts as empty. Rows are treated one by one, so repeated
rows and other columns make no difference.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlens.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Runs of letters or of other signs, with the space marks before them. ``\w`` also takes rarer number signs for letters,
#: which is fine as long as no piece mixes them with others; the encoder checks that.
NUMBER_SIGNS = r"\d_¹²³¼½¾"
CUTTINGS = re.compile(rf"{SPACE}*(?:[^\W{NUMBER_SIGNS}]+|(?:[^\w{SPACE}]|[{NUMBER_SIGNS}])+)|{SPACE}+")
#: Texts are cut into pieces of about so many characters at a time.
PIECE = 1 << 16
NONE = float("-inf")
#: Cuttings of up to so many characters are remembered, so many of them twice over; so are checked pairs.
SHORT, REMEMBERED, PAIRS = 24, 200_000, 500_000


def _marks(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _marks)


class PieceEncoder:
    """``pieces`` maps each piece that joins can form to its id and score; ``byte_ids`` are the ids of the 256 bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], begin: int, end: int):
        if any(CUTTINGS.match(piece).end() < len(piece) for piece in pieces):
            raise ValueError("models whose pieces mix letters with other signs, or end in spaces, are not supported")
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.ids = {piece: i for piece, (i, _) in pieces.items()}
        self.byte_ids, self.ends = byte_ids, (begin, end)
        self.signs = {piece for piece in pieces if len(piece) == 1}
        #: Pieces that joining their own characters gives back; the others never occur.
        reachable = {piece for piece in pieces if len(piece) == 1 or self.joined(piece) == [piece]}
        #: For each of these, the next shorter one that it begins with, if any.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reachable), "")
                        for piece in reachable}
        texts = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        texts |= {i: bytes([b]) for b, i in enumerate(byte_ids)} | {begin: b"", end: b""}
        self.bytes_of = [texts.get(i) for i in range(max(texts) + 1)]
        self.marked = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self._start()

    def _start(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece in self.shorter:
            if len(piece) > 1:  # single signs need no search
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "pairs", "recent", "older")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._start()

    def joined(self, text: str) -> list[str]:
        """Join neighbours, best score and then leftmost first. Only for texts of a piece or two."""
        parts, score = list(text), self.scores.get
        waiting = [score(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while waiting and (best := max(waiting)) > NONE:
            k = waiting.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del waiting[k]
            if k:
                waiting[k - 1] = score(parts[k - 1] + parts[k], NONE)
            if k < len(waiting):
                waiting[k] = score(parts[k] + parts[k + 1], NONE)
        return parts

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether joining the characters of two pieces anew gives the same two."""
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        known = self.pairs[pair] = self.joined("".join(pair)) == [*pair]
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose signs are all known, by backtracking."""
        longest = [*text]
        for last, (before, piece) in self.automaton.iter(text):
            longest[last - before] = piece  # the automaton passes the longest from each place last
        shorter, fits, checked = self.shorter, self._fits, self.pairs.get
        dead_ends = None  # a bit for each place, once there are any
        found, last, place = [], "", 0
        piece = longest[0]
        while True:
            pair = last, piece
            if not last or (fits(pair) if (known := checked(pair)) is None else known):
                end = place + len(piece)
                if dead_ends is None or not dead_ends[end >> 3] >> (end & 7) & 1:
                    found.append(piece)
                    if end == len(text):
                        return found
                    last, place, piece = piece, end, longest[end]
                    continue
            piece = shorter[piece]
            while not piece:
                dead_ends = dead_ends or bytearray(len(text) // 8 + 1)
                dead_ends[place >> 3] |= 1 << (place & 7)
                taken = found.pop()
                place -= len(taken)
                piece, last = shorter[taken], found[-1] if found else ""

    def _cutting(self, text: str) -> bytes:
        """Packed ids of a cutting; unknown signs become the ids of their bytes."""
        if self.signs.issuperset(text):
            return array("i", map(self.ids.__getitem__, self.split(text))).tobytes()
        ids, start = array("i"), 0
        for k in [*(k for k, sign in enumerate(text) if sign not in self.signs), len(text)]:
            if k > start:
                ids.extend(map(self.ids.__getitem__, self.split(text[start:k])))
            ids.extend(self.byte_ids[b] for b in text[k:k + 1].encode())
            start = k + 1
        return ids.tobytes()

    def _new(self, text: str) -> bytes:
        """Packed ids of a cutting that was not seen lately."""
        packed = self.recent.get(text) or self.older.get(text) or self._cutting(text)
        if len(text) <= SHORT:
            if len(self.recent) >= REMEMBERED:
                self.older, self.recent = self.recent, {}
            self.recent[text] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, with those that mark its begin and end."""
        packed, start = [array("i", self.ends[:1]).tobytes()], 0
        text = SPACE + text.replace(" ", SPACE) if text else ""
        while start < len(text):
            end = min(len(text), start + PIECE)
            while end < len(text) and not (text[end] == SPACE != text[end - 1]):
                end = text.find(SPACE, end + (text[end] == SPACE))
                end = len(text) if end < 0 else end
            parts = CUTTINGS.findall(text, start, end)
            packed.append(b"".join([ids or self._new(part) for ids, part in zip(map(self.recent.get, parts), parts)]))
            start = end
        packed.append(array("i", self.ends[1:]).tobytes())
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The text in UTF-8, without the space put before it; each byte that belongs to no character becomes U+FFFD."""
        text = b"".join(map(self.bytes_of.__getitem__, ids))
        if next((i for i in ids if i not in self.ends), None) in self.marked:
            text = text[1:]
        return text.decode("utf-8", "each-byte").encode()


def load_encoder(path: str) -> PieceEncoder:
    """Read a model file; the library named above parses it."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = {i for i in range(model.get_piece_size()) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in range(model.get_piece_size()) if i not in special}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    probe = " ﬁ  a "
    if (not all(map(model.is_byte, byte_ids)) or model.decode(model.encode(probe)) != probe
            or "".join(model.encode("a b", out_type=str)) != f"{SPACE}a{SPACE}b"):
        raise ValueError("only models that leave texts as they are and spell unknown signs in bytes are supported")
    return PieceEncoder(pieces, byte_ids, model.bos_id(), model.eos_id())


def _shared_encoder(model: str | None) -> Broadcast:
    """The encoder, sent to each executor once. The driver reads the file; a vocabulary is a few megabytes."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return SparkSession.active().sparkContext.broadcast(load_encoder(path))


def piece_ids(text: Column, model: str | None = None) -> Column:
    """Ids of a text column. ``model``: path of a model file that the driver can open."""
    encoder = _shared_encoder(model)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        found = [encoder.value.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else [], pa.int32()))

    return ids_of(F.coalesce(text, F.lit("")))


def piece_text(ids: Column, model: str | None = None) -> Column:
    """The text that a column of ids stands for."""
    encoder = _shared_encoder(model)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        return pa.array([encoder.value.decode(row.values.to_numpy().tolist()) for row in ids], pa.binary()).cast(pa.string())

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))


def piece_round_trip(text: Column, model: str | None = None) -> Column:
    """What a text column is stored as and read back as: a struct of ``n_pieces``, ``packed_ids`` and ``decoded``.

    Packed ids are little-endian 32-bit numbers, one after the other. One pass does both, so ids never leave the task.
    """
    encoder = _shared_encoder(model)

    @F.arrow_udf("n_pieces long, packed_ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        counts, packed, decoded = [], [], []
        for text in texts:
            ids = encoder.value.encode(text.as_py())
            counts.append(len(ids))
            packed.append(ids.astype("<u4", copy=False).tobytes())
            decoded.append(encoder.value.decode(ids.tolist()))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())],
            ["n_pieces", "packed_ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))


def with_piece_ids(docs: DataFrame, model: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` and ``n_pieces``, which replace columns of these names."""
    ids = docs.withColumn("piece_ids", piece_ids(F.col(text_col), model))
    return ids.withColumn("n_pieces", F.size("piece_ids").cast("long"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many ids, and digests of the ids (packed) and of the decoded text."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", piece_round_trip(F.col("text")).alias("stored"))
    return docs.select("doc_id", F.col("stored.n_pieces").alias("n_tokens"), F.sha2("stored.packed_ids", 256).alias("ids_sha256"),
                       F.sha2("stored.decoded", 256).alias("decoded_sha256"))
