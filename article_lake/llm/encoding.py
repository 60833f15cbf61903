"""The streaming byte-pair transducer over a column of texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from article_lake.llm.transducer import Decoder, Encoder, transducer

#: Characters of a text that are encoded and decoded at once.
PIECE_CHARS = 1 << 15


def encode_texts(text: Column, path: str) -> Column:
    """The token ids of each whole text; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = transducer(path)
        return pa.array([model.encode(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return encode(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The text that each array of ids stands for; null stays null."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        model = transducer(path)
        return pa.array([None if not a.is_valid else model.decode(a.as_py()).decode("utf-8", "replace") for a in arrays], pa.string())

    return decode(ids)


def round_trip(text: Column, path: str) -> Column:
    """Encode each text and decode its ids as they come: the number of ids, and SHA-256 digests of the
    ids (little-endian unsigned 32-bit integers) and of the decoded text. Neither is ever held whole."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        model = transducer(path)
        rows = []
        for value in texts:
            text = value.as_py() or ""
            encoder, decoder, n, coded, decoded = Encoder(model), Decoder(model), 0, hashlib.sha256(), hashlib.sha256()
            for at in range(0, len(text) + 1, PIECE_CHARS):
                ids = encoder.feed(text[at : at + PIECE_CHARS])
                if at + PIECE_CHARS > len(text):
                    ids += encoder.finish()
                n += len(ids)
                coded.update(np.array(ids, "<u4").tobytes())
                decoded.update(decoder.feed(ids).encode())
            decoded.update(decoder.finish().encode())
            rows.append((n, coded.hexdigest(), decoded.hexdigest()))
        n, coded, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
