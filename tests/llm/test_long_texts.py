"""Very long and deeply nested texts, which take time in proportion to their length."""

from __future__ import annotations

import base64
import gzip
import time

import pytest

from kestrel.llm import licences, secrets

PLAIN = 'token = "abcdefghijklmnop"'  # made up for the test


@pytest.mark.parametrize("nest", ["%" + "25" * 500_000 + "41", "\\" + "u005c" * 200_000 + "u0041", "&" + "#38;" * 250_000 + "#65;"])
def test_deep_nests_of_escapes_end_soon(nest):
    begin = time.monotonic()
    found = secrets.find(f"{nest} {PLAIN}")
    assert time.monotonic() - begin < 20
    assert (len(nest) + 1, 0, len(nest) + len(PLAIN), 0) in found


def test_a_secret_of_nested_escapes_is_found_where_it_stands():
    for open_, deeper in (("%", "25"), ("\\", "u005c")):
        for depth in (0, 1, 7):
            last = "{:02x}" if open_ == "%" else "u{:04x}"
            text = "é " + "".join(open_ + deeper * depth + last.format(b) for b in PLAIN.encode())
            ((start, kind, end, _),) = [f for f in secrets.find(text) if f[1] == 0]
            assert start == 2 and 0 < len(text) - end <= len(open_ + deeper * depth) + 5


def test_a_secret_beneath_very_much_compressed_text_is_found():
    filler = b"nothing to see in this line\n" * 2_000_000
    packed = base64.b64encode(gzip.compress(filler + PLAIN.encode() + b"\n" + filler, 6, mtime=0)).decode()
    assert (2, 0) in {f[:2] for f in secrets.find(f"x {packed} y")}


HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)


def _wrapped(text: str, width: int) -> str:
    lines = [""]
    for word in text.split():
        if lines[-1] and len(lines[-1]) + len(word) >= width:
            lines.append("")
        lines[-1] += f" {word}" if lines[-1] else word
    return "\n".join(f"# {line}" for line in lines)


def test_licences_of_very_long_files_and_narrow_headers(spark):
    plain = "a line of the file itself\n" * 100_000
    files = [
        ("long.txt", f"{plain}Licensed under the Apache License, Version 2.0.\n"),
        ("all.txt", "no licence is given for this line\n" * 20_000 + "Released under the MIT License."),
        ("two.c", _wrapped(HEADER.format(2), 20)),
        ("three.c", f"x = 1\n{_wrapped(HEADER.format(3), 20)}\n\ny = 2"),
    ]
    begin = time.monotonic()
    rows = licences.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert time.monotonic() - begin < 120
    assert {r.path: r.licence for r in rows} == {
        "long.txt": "Apache-2.0", "all.txt": "MIT", "two.c": "GPL-2.0", "three.c": "GPL-3.0"
    }
