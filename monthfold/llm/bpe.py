"""Byte-level BPE encoding and decoding of whole texts, without a shuffle.

Texts are split on whitespace into chunks, and each task encodes each distinct chunk once. The
normaliser and pre-tokenizer are loaded from the tokenizer file; words are then split at forced
boundaries and merged by `merges.MergeTable`. Token ids are stored as little-endian unsigned 32-bit
integers in a binary column, which `numpy.frombuffer(ids, "<u4")` reads without copying.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthfold.llm.merges import MergeTable
from monthfold.llm.tasks import (
    BoundedCache,
    make_sliced_udf,
    to_struct_array,
    sanitize_text,
)
from monthfold.llm.words import (
    runs_to_binary,
    arrow_to_numpy,
    run_sums,
    binary_to_runs,
    run_offsets,
)

ID_TYPE = np.dtype("<u4")

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted({*range(256)} - {*_PRINTABLE}), start=256))
# Synthetic text covering the cases where a pre-tokenizer pattern could span a chunk boundary.
_PROBE_TEXT = "It's  a\n\nB.\n c!\nd\t 12345 -\r\nÉ\u0301 \u00a0x "


class BytePairCodec:
    """A byte-level BPE tokenizer built from a `tokenizers` JSON definition.

    Output matches that library with `add_special_tokens=False` and `skip_special_tokens=False`,
    with no truncation or padding. Special tokens that appear literally in a text map to their ids.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        _validate_tokenizer_spec(spec)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._memo = BoundedCache()

        tokenizer = Tokenizer.from_str(json.dumps(spec))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        unsafe_bytes = [
            *range(0x21),
            *_WIDE_SPACE_LEADS,
            *(token.encode()[0] for token in longest_first),
        ]
        self._starts_word = ~np.isin(np.arange(256), unsafe_bytes)

        self._decodes_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        token_bytes = [
            self._spell(id_to_token.get(token_id))
            for token_id in range(max(id_to_token) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())

        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError("this tokenizer's words reach across white space")

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "BytePairCodec":
        """Load a tokenizer from `directory` (default TOKENIZER_DIR). Executors don't need the file."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the token count of each text."""
        data, lengths = binary_to_runs(texts, np.uint8)
        is_boundary = _IS_SPACE[data] & np.roll(self._starts_word[data], -1)
        text_starts = run_offsets(lengths)[lengths > 0]
        is_boundary[text_starts - 1], is_boundary[text_starts] = False, True
        chunk_starts = np.flatnonzero(is_boundary)
        chunks = runs_to_binary(
            data, np.diff(chunk_starts, append=len(data))
        ).dictionary_encode()
        unique_chunks = arrow_to_numpy(chunks.dictionary).tolist()
        encoded = pa.array(
            self._memo.apply(self._encode_chunks, unique_chunks), pa.binary()
        )
        ids, tokens_per_chunk = binary_to_runs(encoded.take(chunks.indices), ID_TYPE)
        chunks_per_text = np.diff(
            np.searchsorted(chunk_starts, np.cumsum(lengths)), prepend=0
        )
        return ids, run_sums(tokens_per_chunk, chunks_per_text)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode a flat id array into one text per entry of `lengths`, skipping unknown ids."""
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        offsets = np.cumsum([0, *run_sums(arrow_to_numpy(tokens.is_valid()), lengths)])
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, b"" if self._decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in arrow_to_numpy(joined)],
            pa.string(),
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        pre_tokenize = self._splitter.pre_tokenize_str
        split_on_specials = self._special.split
        words = []
        chunk_ends = []
        special_ids_by_index = {}
        for chunk in chunks:
            for part in split_on_specials(chunk.decode()):
                if part in self._special_ids:
                    # Add a one-byte placeholder word, overwritten below with the special token id.
                    special_ids_by_index[len(words)] = self._special_ids[part]
                    words.append("!")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            chunk_ends.append(len(words))
        ids, tokens_per_word = self.merges.encode(words)
        ids[run_offsets(tokens_per_word)[[*special_ids_by_index]]] = [
            *special_ids_by_index.values()
        ]
        tokens_per_chunk = run_sums(tokens_per_word, np.diff(chunk_ends, prepend=0))
        return arrow_to_numpy(
            runs_to_binary(ids.astype(ID_TYPE), tokens_per_chunk)
        ).tolist()

    def _spell(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        if self._decodes_bytes and token not in self._special_ids:
            return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        return token.encode()


def encode_texts(
    documents: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize `text`, adding `ids` and `n_tokens`, plus `decoded` if `round_trip` is set.

    Null text is treated as empty and yields no ids. Duplicate rows are preserved, and existing
    columns with the output names are overwritten. Merges of equal rank are applied left to right.
    Texts are never truncated, and empty input returns no rows.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, lengths = broadcast_codec.value.encode(texts)
        extra_fields = (
            {"decoded": broadcast_codec.value.decode(ids, lengths)}
            if round_trip
            else {}
        )
        return to_struct_array(
            ids=runs_to_binary(ids, lengths), n_tokens=lengths, **extra_fields
        )

    fields = {"ids": "binary", "n_tokens": "bigint"} | (
        {"decoded": "string"} if round_trip else {}
    )
    return_type = ", ".join(map(" ".join, fields.items()))
    encoded = make_sliced_udf(documents.sparkSession, encode_batch, return_type)(
        sanitize_text("text")
    )
    return documents.withColumns({name: encoded[name] for name in fields})


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's `ids`, with no length limit, and add or overwrite the `decoded` column.

    Null `ids` decode to an empty string. Duplicate rows are preserved; empty input returns no rows.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    decode_udf = make_sliced_udf(
        df.sparkSession,
        lambda ids: broadcast_codec.value.decode(*binary_to_runs(ids, ID_TYPE)),
        "string",
    )
    return df.withColumn("decoded", decode_udf(F.coalesce("ids", F.lit(b""))))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")
    for component, options in [
        (model, ["dropout", "continuing_subword_prefix", "ignore_merges"]),
        (last_step, ["add_prefix_space"]),
        *(
            (token, ["single_word", "lstrip", "rstrip"])
            for token in spec["added_tokens"]
        ),
    ]:
        if unsupported := [option for option in options if component.get(option)]:
            raise ValueError(f"the tokenizer option {unsupported[0]} is not supported")
