"""Token counts of documents without building their token ids."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.texts import map_texts

#: A word with the spaces before it, or the spaces at the end of a text.
PRE_TOKEN = re.compile(" *[^ ]+| +$")


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, keep: list[str] | None = None,
                 remembered: int = 500_000) -> DataFrame:
    """Per document: ``row``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model_path`` is a sentencepiece model whose pieces never reach across
    the start of a word, so a text's count is the sum over its pre-tokens
    (words with the spaces before them).  Each distinct pre-token is counted
    once per task and joined to the pre-tokens of every document by a lookup;
    up to ``remembered`` counts are held at a time.  No ids are built.

    Null and empty texts have 0 bytes and 0 tokens; special strings inside a
    text are ordinary text, as the library's default has it.
    """
    import sentencepiece

    with open(model_path, "rb") as file:
        model = file.read()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    if any("▁" in p.lstrip("▁") for p in pieces) \
            or "".join(tokenizer.encode("ﬁ  x ", out_type=str)) != "▁ﬁ▁▁x▁":
        raise ValueError(f"{model_path}: its pieces can't be counted word by word")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    class Pieces(dict):
        """Pre-token -> number of pieces, counted when first seen."""

        def __init__(self):
            self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
            self[""] = 1  # one space at the end of a text

        def __missing__(self, word):
            self[word] = n = len(self.tokenizer.encode(word))
            return n

    def start():
        pieces = Pieces()

        def count(text):
            text = (text or b"").decode("utf-8", "replace").replace("▁", " ")
            if not text:
                return 0
            if "  " in text or text[0] == " " or text[-1] == " ":
                first, *others = PRE_TOKEN.findall(text)
                words = [first, *[w[1:] for w in others]]  # the model adds a space before each word itself
            else:
                words = text.split(" ")
            return sum(map(pieces.__getitem__, words))

        def kernel(texts):
            nonlocal pieces
            counts = []
            for text in texts:
                counts.append(count(text))
                if len(pieces) > remembered:
                    pieces = Pieces()
            return [len(t or b"") for t in texts], counts, [n > limit for n in counts]
        return kernel

    return map_texts(docs, start, {"n_bytes": pa.int64(), "n_tokens": pa.int64(), "over_limit": pa.bool_()},
                     docs.columns if keep is None else keep)
