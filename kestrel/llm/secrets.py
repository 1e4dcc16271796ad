"""Finds credentials in texts, also beneath layers of encoding.

Each text is scanned as it stands. Then a worklist unwraps what looks encoded: percent escapes,
Unicode escapes and base64, on one line or wrapped, whose bytes may be compressed. Every unwrapped
layer is the text with the decoded parts in place, is scanned again and may itself be unwrapped,
until nothing new appears. An escape of an escape is unwrapped down to its character at once, so
deep nests of them take no longer than their length. A layer that was seen before is not taken up again, so encodings that lead back
to themselves end. Finds are reported by their position in the original text.
"""

from __future__ import annotations

import base64
import codecs
import html
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The kinds of secret, in the order in which finds at one position are listed.
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ASSIGN_MIN_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: One escape, with any number of escapes of its own first character in it: %2541 is an escaped %41.
PERCENT_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
UNICODE = re.compile(
    r"\\(?:u005[cC]|x5[cC])*(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})"
    r"|&(?:#38;|#x26;)*#(?:[0-9]{1,7}|x[0-9A-Fa-f]{1,6});"
)
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 that goes on over the next lines, which may be indented.
WRAPPED = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}"
)
#: Where base64 may start or end within a match: at line breaks, and at marks that also part URLs.
BREAK = re.compile(r"[/_-]|\s+")
LEAST_DIGITS = 16

#: Compressed text is unpacked in pieces of so many bytes. If there are several, each is searched
#: together with the end of the one before it, and only what it hides is kept.
PIECE_BYTES, OVERLAP = 16 * 1024 * 1024, 64 * 1024

SPANS = "array<struct<kind:string,start:int,end:int,depth:int>>"

#: Decoded text of a part and, for each of its characters, where it starts and ends in the part.
Decoded = tuple[str, np.ndarray, np.ndarray]


def scan(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of every secret that ``text`` shows openly."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= ASSIGN_MIN_VALUE:
            yield m.start(), 0, m.end()
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()


def _placed(text: str, source_chars_per_byte: float, length: int) -> Decoded:
    """Positions of decoded characters whose bytes take equal room in the encoded part."""
    ends = np.cumsum([len(c.encode("utf-8")) for c in text], dtype=np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    upto = np.ceil(ends * source_chars_per_byte).astype(np.int64)
    return text, (starts * source_chars_per_byte).astype(np.int64), np.minimum(upto, length)


def _from_percent(part: str) -> Decoded | None:
    escapes = [(m[1], m.end()) for m in PERCENT_BYTE.finditer(part)]
    try:
        text = bytes.fromhex("".join(digits for digits, _ in escapes)).decode("utf-8")
    except UnicodeDecodeError:
        return None
    ends = np.array([end for _, end in escapes])
    _, first, last = _placed(text, 1, len(escapes))
    return text, np.concatenate(([0], ends))[first], ends[last - 1]


def _from_unicode(part: str) -> Decoded | None:
    if part[0] == "&":
        char = html.unescape("&" + part[part.rindex("#") :])
    else:
        char = chr(int(part[max(part.rfind("u"), part.rfind("x")) + 1 :], 16))
    if len(char) != 1 or "\ud800" <= char <= "\udfff":
        return None
    return char, np.array([0]), np.array([len(part)])


def _unpacked(data: bytes) -> tuple[str, int] | None:
    """What gzip or zlib data says, and its packed size; None if it is cut off or no text.

    Of text in several pieces only the parts with secrets are given, each in a paragraph.
    """
    stream, decoder = zlib.decompressobj(wbits=47), codecs.getincrementaldecoder("utf-8")()
    held, hidden, left = "", {}, data
    try:
        while not stream.eof:
            piece = stream.decompress(left, PIECE_BYTES)
            left = stream.unconsumed_tail
            if not piece and not left and not stream.eof:
                return None
            text = decoder.decode(piece, stream.eof)
            if len(_printable(text)) < len(text):
                return None
            held += text
            if hidden or not stream.eof:
                hidden |= dict.fromkeys(held[start:end] for start, _, end, _ in find(held))
                hidden[""] = None
                held = held[-OVERLAP:]
    except (zlib.error, UnicodeDecodeError):
        return None
    return "\n\n".join(hidden) if hidden else held, len(data) - len(stream.unused_data)


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[0] == 0x78 and not int.from_bytes(data[:2], "big") % 31


def _bytes(digits: str) -> bytes:
    """The whole bytes that base64 digits give, without a last digit that gives none."""
    digits = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.b64decode(digits + "=" * (-len(digits) % 4))


def _readable(data: bytes) -> str:
    """The text that ``data`` starts with, up to the first byte or character that is none."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError as error:
        text = data[: error.start].decode("utf-8")
    return _printable(text)


def _printable(text: str) -> str:
    """``text`` up to the first character that is neither printed nor white space of a line."""
    if text.replace("\n", "").replace("\r", "").replace("\t", "").isprintable():
        return text
    return text[: next(k for k, c in enumerate(text) if not c.isprintable() and c not in "\n\r\t")]


def _read_base64(digits: str, start: int, ends: list[int]) -> tuple[str, int, bool] | None:
    """Text of the base64 from ``start`` on, the digit where it ends, and whether it was packed."""
    head = _bytes(digits[start : start + LEAST_DIGITS])
    if _is_packed(head):
        unpacked = _unpacked(_bytes(digits[start:]))
        if unpacked is not None and unpacked[0]:
            return unpacked[0], start - (-4 * unpacked[1] // 3), True
    # A character may go on behind the head.
    if len(_readable(head).encode("utf-8")) < len(head) - 3:
        return None
    data = _bytes(digits[start:])
    size = len(_readable(data).encode("utf-8"))
    for end in reversed(ends[bisect_left(ends, start + LEAST_DIGITS) : bisect_right(ends, start + size * 4 // 3 + 2)]):
        n_bytes = (end - start) * 3 // 4
        if n_bytes <= size and (end - start) % 4 != 1:
            text = _readable(data[:n_bytes])
            if len(text.encode("utf-8")) == n_bytes:
                return text, end, False
    return None


def _from_base64(part: str) -> Decoded | None:
    """``part`` with all that is base64 in it decoded, and the rest as it stands."""
    whole = part.rstrip("=")
    breaks = [m.span() for m in BREAK.finditer(whole)]
    places = None
    digits = whole.translate({ord("-"): "+", ord("_"): "/"})
    if "\n" in whole:
        places = np.array([k for k, c in enumerate(whole) if not c.isspace()])
        digits = "".join(digits.split())
        cuts = np.searchsorted(places, np.array(breaks)).tolist()
    else:
        cuts = breaks
    ends = sorted({*(a for a, _ in cuts), len(digits)})
    texts, froms, tos, done, kept = [], [], [], 0, 0
    for start in (0, *(b for _, b in cuts)):
        if start < done or start + LEAST_DIGITS > len(digits):
            continue
        found = _read_base64(digits, start, ends)
        if found is None:
            continue
        text, done, packed = found
        first = start if places is None else int(places[start])
        last = len(part) if done >= len(digits) else done if places is None else int(places[done - 1]) + 1
        if packed:
            begin, end = np.full(len(text), first), np.full(len(text), last)
        else:
            _, begin, end = _placed(text, 4 / 3, done - start)
            begin, end = begin + start, end + start
            if places is not None:
                begin, end = places[begin], places[end - 1] + 1
        same = np.arange(kept, first)
        texts += [part[kept:first], text]
        froms += [same, begin]
        tos += [same + 1, end]
        kept = last
    if not texts:
        return None
    same = np.arange(kept, len(part))
    return "".join([*texts, part[kept:]]), np.concatenate([*froms, same]), np.concatenate([*tos, same + 1])


DECODERS: tuple[tuple[re.Pattern, Callable[[str], Decoded | None]], ...] = (
    (PERCENT, _from_percent),
    (UNICODE, _from_unicode),
    (BASE64, _from_base64),
    (WRAPPED, _from_base64),
)


def _unwrap(text: str, starts, ends, pattern, decoder) -> Decoded | None:
    """The layer beneath ``text`` for one encoding, placed in the original text."""
    texts, froms, tos, done = [], [], [], 0
    for m in pattern.finditer(text):
        decoded = decoder(m[0])
        if decoded is None:
            continue
        if starts is None:
            starts = np.arange(len(text))
            ends = starts + 1
        texts += [text[done : m.start()], decoded[0]]
        froms += [starts[done : m.start()], starts[m.start() + decoded[1]]]
        tos += [ends[done : m.start()], ends[m.start() + decoded[2] - 1]]
        done = m.end()
    if not texts:
        return None
    texts.append(text[done:])
    return (
        "".join(texts),
        np.concatenate([*froms, starts[done:]]),
        np.concatenate([*tos, ends[done:]]),
    )


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode("utf-8"))


def find(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, depth) of all secrets in ``text``, sorted; depth 0 is the text itself."""
    found: dict[tuple[int, int, int], int] = dict.fromkeys(scan(text), 0)
    worklist, seen = [(text, None, None, 1)], {_digest(text)}
    while worklist:
        layer, starts, ends, depth = worklist.pop(0)
        for pattern, decoder in DECODERS:
            beneath = _unwrap(layer, starts, ends, pattern, decoder)
            if beneath is None or (digest := _digest(beneath[0])) in seen:
                continue
            seen.add(digest)
            for start, kind, end in scan(beneath[0]):
                place = int(beneath[1][start]), kind, int(beneath[2][end - 1])
                found.setdefault(place, depth)
            worklist.append((*beneath, depth + 1))
    return sorted((*place, depth) for place, depth in found.items())


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans`` in place of the text: kind, start, end and depth of each secret.

    Positions count code points and ends are exclusive. Depth 0 marks what the text shows
    openly, a higher depth how many layers had to be unwrapped. Spans are sorted by start, then
    kind in the order of ``KINDS``. A null text counts as empty and has no spans. An existing
    column named ``spans`` is replaced.
    """
    columns = [c for c in docs.columns if c not in (text_col, "spans")]
    spans_type = pa.list_(
        pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())]
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [
                    {"kind": KINDS[kind], "start": start, "end": end, "depth": depth}
                    for start, kind, end, depth in find(text.as_py() or "")
                ]
                for text in batch[text_col]
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(spans, spans_type)], [*columns, "spans"]
            )

    schema = docs.select(*columns, F.lit(None).cast(SPANS).alias("spans")).schema
    return docs.select(*columns, text_col).mapInArrow(run, schema)
