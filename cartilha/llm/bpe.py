"""Byte-level BPE using a sentencepiece model built directly from a rank file.

sentencepiece merges the adjacent pair whose concatenation has the highest score, while a rank file
prioritises the lowest rank. Mapping each byte to one character, using the negated rank as the score
and disabling normalisation makes the two algorithms equivalent. No training is involved.
"""

import base64
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cartilha.llm.batches import Kernel, annotate, annotate_text, to_list_array

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Matches contractions, then letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken splits them as symbols, whereas leaving them
# to ``regex`` would make token ids depend on its installed version.
_AFTER_UNICODE_16 = (
    r"՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔"
    r"꟝-꟱꭬-꭭\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DF1\U0001246F-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
# The leading character class is a fast path: most text needs only one comparison per character.
_RECENT_CHARACTER = re.compile(rf"[^\x00-՗](?<=[{_AFTER_UNICODE_16}])")

# Byte b maps to U+0100 + b: Latin letters, none of which sentencepiece treats specially.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_ENCODED = "token_ids array<int>, n_tokens long"
_MEMO_ENTRIES = 300_000
_MEMO_KEY_LENGTH = 32


@dataclass(frozen=True)
class Tokenizer:
    """A serialised sentencepiece model with ranks as token ids, plus its pre-tokenizer regex."""

    model: bytes
    pattern: str = SPLIT_PATTERN


def read_ranks(path: str | os.PathLike | None = None) -> dict[bytes, int]:
    """Read a rank file (one Base64 token and rank per line), by default from ``TOKENIZER_DIR``."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    entries = map(bytes.split, filter(None, path.read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_tokenizer(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a tokenizer from ``ranks``, which must be contiguous from 0 and cover every byte."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("The ranks must count up from 0 without gaps")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must have a token for every byte")

    model = sentencepiece_model_pb2.ModelProto()
    for token in sorted(ranks, key=ranks.get):
        model.pieces.add(piece=_to_piece(token), score=-ranks[token])
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)

    trainer_spec = model.trainer_spec
    trainer_spec.model_type = trainer_spec.BPE
    trainer_spec.unk_id = len(ranks)
    trainer_spec.bos_id = trainer_spec.eos_id = trainer_spec.pad_id = -1

    normalizer_spec = model.normalizer_spec
    normalizer_spec.name = "identity"
    normalizer_spec.add_dummy_prefix = False
    normalizer_spec.remove_extra_whitespaces = False
    normalizer_spec.escape_whitespaces = False
    return Tokenizer(model.SerializeToString(), pattern)


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Convert the model's pieces back to raw bytes, indexed by token id."""
    processor = SentencePieceProcessor(model_proto=tokenizer.model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return [piece.translate(_CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces]


class Encoder(dict):
    """Per-task sentencepiece encoder with a bounded cache of packed token ids by pre-token."""

    def __init__(self, tokenizer: Tokenizer):
        self._processor = SentencePieceProcessor(model_proto=tokenizer.model)
        self._unknown = self._processor.unk_id()
        self._pattern = regex.compile(tokenizer.pattern)

    def __missing__(self, pre_token: str) -> bytes:
        piece = _to_piece(pre_token.encode())
        # An in-vocabulary pre-token encodes to a single token, even if no merges produce it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed_ids = np.array(ids, np.int32).tobytes()
        if len(pre_token) <= _MEMO_KEY_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[pre_token] = packed_ids
        return packed_ids

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens using Unicode 16 character classes."""
        if text.isascii() or not _RECENT_CHARACTER.search(text):
            return self._pattern.findall(text, concurrent=False)
        masked_text = _RECENT_CHARACTER.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[slice(*match.span())] for match in self._pattern.finditer(masked_text)
        ]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self.__getitem__, self.split(text))), np.int32
        )


def _make_encode_kernel(tokenizer: Tokenizer) -> Kernel:
    encoder = Encoder(tokenizer)

    def kernel(texts: pa.Array) -> dict:
        ids = [encoder.encode(text) for text in texts.to_pylist()]
        sizes = list(map(len, ids))
        return {
            "token_ids": to_list_array(sizes, np.concatenate(ids)),
            "n_tokens": sizes,
        }

    return kernel


def _make_decode_kernel(tokenizer: Tokenizer, output: str) -> Kernel:
    vocabulary = pa.array([*token_bytes(tokenizer), _REPLACEMENT], pa.binary())
    unk_id = len(vocabulary) - 1

    def kernel(id_lists: pa.Array) -> dict:
        flat_ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        pieces = vocabulary.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded = pc.binary_join(to_list_array(sizes, pieces), b"")
        return {output: pc.if_else(id_lists.is_valid(), decoded, None)}

    return kernel


def encode(docs_df: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without truncation or special tokens.

    Null and empty texts produce no tokens. Rows are encoded independently, including duplicates,
    and empty input gives empty output. Other columns pass through, unless overwritten by new ones.
    """
    return annotate_text(
        docs_df, text, partial(_make_encode_kernel, tokenizer), _ENCODED
    )


def decode(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode token ids into the binary column ``output``, which may end mid-character.

    A null list decodes to null, and a null or unknown id decodes to U+FFFD. Rows and other columns
    are handled as in ``encode``.
    """
    make_kernel = partial(_make_decode_kernel, tokenizer, output)
    return annotate(
        encoded_df, [col(ids)], array_size(ids), make_kernel, f"`{output}` binary"
    )


def encode_and_decode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    output: str = "decoded",
) -> DataFrame:
    """Run ``encode`` then ``decode`` in one UDF, so each task uses one Python worker, not two."""

    def make_kernel() -> Kernel:
        encode_fn = _make_encode_kernel(tokenizer)
        decode_fn = _make_decode_kernel(tokenizer, output)

        def kernel(texts: pa.Array) -> dict:
            encoded = encode_fn(texts)
            return encoded | decode_fn(encoded["token_ids"])

        return kernel

    return annotate_text(docs_df, text, make_kernel, f"{_ENCODED}, `{output}` binary")
