"""Encode texts with the tokenizers of other libraries, remembering the words that recur.

A tokenizer comes as a file: ``.json`` for ``tokenizers``, ``.model`` for
``sentencepiece``. The file is read where the job is defined and travels with
the tasks, so workers need no folder of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version

import pyarrow as pa
import pyarrow.compute as pc

#: A space after a character that is none: no token reaches across its left side.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: White space before a space. In a text without these, every space is such a place.
SPACED = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]
#: Stretches of text that a worker remembers before it starts again, and the longest of them.
REMEMBERED, LONGEST = 500_000, 100
#: Characters given to a library at once.
AT_ONCE = 1_000_000


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer as the library that reads it and the file's bytes.

    With ``plain`` the strings of special tokens are text like any other;
    otherwise the library treats them as it does by default.
    """

    library: str
    data: bytes
    plain: bool = False

    @classmethod
    def read(cls, name: str, folder: str | None = None, plain: bool = False) -> TokenizerFile:
        """The file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        library = "tokenizers" if name.endswith(".json") else "sentencepiece"
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return cls(library, file.read(), plain)

    def version(self) -> str:
        """A digest that changes with the file, the library's version and the treatment of special tokens."""
        about = f"{self.library} {version(self.library)} {self.plain}\n".encode()
        return hashlib.sha256(about + self.data).hexdigest()


class Encoder:
    """Token ids of texts, without tokens added at the begin or end, truncation or padding."""

    def __init__(self, file: TokenizerFile) -> None:
        self.known: dict[str, bytes] = {}
        if file.library == "tokenizers":
            self._load_tokenizers(file)
        else:
            self._load_sentencepiece(file)

    def _load_tokenizers(self, file: TokenizerFile) -> None:
        # Spark already runs one task for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_buffer(file.data)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = file.plain
        self.encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        self.piece, self.size = model.id_to_token, model.get_vocab_size()
        about = json.loads(file.data)
        splitter = about["pre_tokenizer"] or {}
        self.cuts = (
            about["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
            and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in about["added_tokens"])
        )
        self.cut_space = " "

    def _load_sentencepiece(self, file: TokenizerFile) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=file.data)
        self.encode = lambda texts: model.encode(texts, num_threads=1)
        self.piece, self.size = model.id_to_piece, model.get_piece_size()
        self.is_byte = model.is_byte
        # The model puts a space before each text, which stands for the one at the cut.
        a, b, spaced = self.encode(["a", "b", " b"])
        self.cuts = (
            self.encode(["a b", "a  b"]) == [a + b, a + spaced]
            and b != spaced
            and not any("▁" in self.piece(i).lstrip("▁") for i in range(self.size))
        )
        self.cut_space = ""

    def stretches(self, text: str) -> list[str]:
        """Parts of a text whose tokens, put together, are those of the text; but for the first, without their space."""
        if not self.cuts:
            return [text]
        if any(pair in text for pair in SPACED) or not self.cut_space and text != text.strip(" "):
            first, *others = CUT.split(text)
            return [first, *(part[1:] for part in others)]
        return text.split(" ")

    def ids(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as 32-bit integers one after the other."""
        parts = [self.stretches(text) for text in texts]
        firsts = [array("i", ids).tobytes() for some in _shares([p.pop(0) for p in parts]) for ids in self.encode(some)]
        new = list(set().union(*parts).difference(self.known))
        for some in _shares(new):
            found = self.encode([self.cut_space + part for part in some] if self.cut_space else some)
            self.known.update(zip(some, (array("i", ids).tobytes() for ids in found)))
        joined = [first + b"".join(map(self.known.__getitem__, some)) for first, some in zip(firsts, parts)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for part in new:
            if len(part) > LONGEST:
                self.known.pop(part, None)
        return joined


def _shares(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in lists of about ``AT_ONCE`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= AT_ONCE:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


@lru_cache(maxsize=4)
def encoder(file: TokenizerFile) -> Encoder:
    """The encoder of a file, built once in each worker process."""
    return Encoder(file)


def in_shares(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches of rows so that each has about ``size`` bytes in ``column``, or one row."""
    for batch in batches:
        start = total = 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for i, length in enumerate(lengths):
            if total and total + length > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += length
        if start < len(lengths):
            yield batch.slice(start)
