"""Byte-level BPE encoding with a cache of space-delimited pieces.

The split pattern of a byte-level vocabulary always ends a token before a single
space between visible characters, so pieces cut there encode on their own. A
worker encodes each piece once through the tokenizers library and joins the
cached ids; a text in which a piece starts or ends in white space is encoded
whole.
"""

from __future__ import annotations

from array import array
from itertools import islice

from tokenizers import Tokenizer

#: Pieces a worker keeps between batches, about 150 bytes each.
CACHED_PIECES = 1_500_000


class PieceEncoder:
    """``encode_batch`` gives each text's ids as little-endian unsigned integers of ``width`` bytes."""

    def __init__(self, tokenizer_json: str, cached: int = CACHED_PIECES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = "H" if self.width == 2 else "I"
        self.cached, self.pieces = cached, {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind, x.ids).tobytes() for x in found]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        known = self.pieces
        split = [text.split(" ") for text in texts]
        # The first piece has no space before it and is encoded apart.
        firsts = [pieces.pop(0) for pieces in split]
        fresh = list(set().union(*split).difference(known))
        # None marks a piece whose white space could join that of its neighbours.
        regular = [x for x in fresh if x and not x[0].isspace() and not x[-1].isspace()]
        known.update(dict.fromkeys(fresh))
        known.update(zip(regular, self._ids([f" {x}" for x in regular]), strict=True))
        out: list[bytes] = self._ids([first if rest else "" for first, rest in zip(firsts, split, strict=True)])
        whole = []
        for i, (first, rest) in enumerate(zip(firsts, split, strict=True)):
            parts = list(map(known.__getitem__, rest))
            if not rest or first[-1:].isspace() or None in parts:
                whole.append(i)
            else:
                out[i] += b"".join(parts)
        for i, ids in zip(whole, self._ids([texts[i] for i in whole]), strict=True):
            out[i] = ids
        for piece in list(islice(reversed(known), max(0, len(known) - self.cached))):
            del known[piece]
        return out
