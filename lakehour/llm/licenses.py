"""Recognise licence texts by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling, titles and the copyright line.
A text is brought into a canonical form without these, and the digest of the whole form is
looked up among those of known licences. Both the whole document and each of its lines are
looked up, since documents often carry a one-line licence notice.

Null, empty and purely typographic texts match nothing; repeated rows each get their row.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: {0}Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. {1}Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_NAMES = (
    " {2}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,'
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
    " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
    " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE"
    " USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
#: The BSD licences, with conditions marked by bullets or by numbers.
_BSD_TEXTS = tuple(
    (name, reserved + (_BSD_CONDITIONS + names + _BSD_DISCLAIMER).format(*marks))
    for name, names in (("BSD-2-Clause", ""), ("BSD-3-Clause", _BSD_NAMES))
    for marks in (("", "", ""), ("1. ", "2. ", "3. "))
    for reserved in ("", "All rights reserved. ")
)
#: Licence id and the text that states it.
KNOWN_TEXTS = (
    *_BSD_TEXTS,
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("proprietary", "All rights reserved."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE'
        " INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR"
        " ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF"
        " USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF"
        " OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated'
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        ' substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS'
        " OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE"
        " AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR"
        " OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION"
        " WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
)
#: Digests of the canonical forms of longer licences, as their publishers state them:
#: whole, and up to the end of the terms where a part on how to apply them follows.
KNOWN_DIGESTS = (
    ("Apache-2.0", "3b35cd411b31c344eb1340ad1ce5cb34"),
    ("Apache-2.0", "d9650e06efdc49cbdd19d326e9864f37"),
    ("Artistic-1.0-Perl", "48a1eda75bf6cb8edfe06a9eb69b3820"),
    ("CC0-1.0", "e34fce134283cd134965e9d80125c331"),
    ("GFDL-1.2-only", "69c04baa40c4a96c381bee44575d4c84"),
    ("GFDL-1.3-only", "7c07bb62452b0eadae843daffee01bf4"),
    ("GPL-1.0-only", "0f8b886a433ef1fcd6b83df8927e584a"),
    ("GPL-1.0-only", "64cb878a4ab814c666db70adc2bca0d9"),
    ("GPL-2.0-only", "edb9d26d907ab4e1d1def7fe3bea0192"),
    ("GPL-2.0-only", "a525300decdd0bef7a302b773f6cc8d6"),
    ("GPL-3.0-only", "75e8d13c85ae4482d7fa905f407184ce"),
    ("GPL-3.0-only", "1b4ea0b8e3b271ef3da4ebf2c827c016"),
    ("LGPL-2.0-only", "783512094b436146e9b0d2c4b0f54d0a"),
    ("LGPL-2.0-only", "ff14ce5065fbab7cfb6c9677205bef18"),
    ("LGPL-2.1-only", "9277d358d14b67636aa9b43940799d64"),
    ("LGPL-2.1-only", "a91d4794684b0b14748d955f8808ed25"),
    ("LGPL-3.0-only", "5300abb924e1c0e6ce64fd96dae7411d"),
    ("MPL-1.1", "679af236aafb8c01340077a54b126e05"),
    ("MPL-2.0", "6d44b978c3933fa4c1fe334794616455"),
    ("BSD-3-Clause", "b8370374a86b873df567c01bf4ccc83f"),
)
#: Spellings that licence texts use for the same word.
EQUIVALENT = {
    b"licence": b"license",
    b"licenced": b"licensed",
    b"licences": b"licenses",
    b"sublicence": b"sublicense",
    b"organisation": b"organization",
    b"authorised": b"authorized",
    b"acknowledgement": b"acknowledgment",
    b"favour": b"favor",
    b"fulfil": b"fulfill",
    b"https": b"http",
}
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
# Lines that state a holder or a year, not sentences that speak of copyright.
_COPYRIGHT_LINE = re.compile(
    r"(?im)^[ \t*#/;-]*(?:copyright\b(?=.*(?:\(c\)|\u00a9|\b[0-9]{4}\b|year|yyyy))|\(c\)[ \t]*(?:copyright|[0-9]{4})|\u00a9).*$"
)
# Lines above a licence that only name it, its version or its address.
_TITLE = re.compile(rb"(?!(?:the )?license\b|.*\b(?:under|licensed)\b)(?:.*\blicense\b.*|version [0-9].*|http .*)")
_TITLE_WORDS = 8
_TYPOGRAPHIC = re.compile("[\u00a0\u00a9\u00ab\u00ae\u00bb\u2010-\u2027]")


def _words(text: str) -> bytes:
    return b" ".join([EQUIVALENT.get(w, w) for w in text.encode().translate(_PLAIN).split()])


def _without_title(text: str) -> str:
    """The text from its first line on that isn't a licence's title; a text of titles alone stays whole."""
    if "\n" not in text:
        return text
    start = 0
    while (end := text.find("\n", start)) >= 0:
        # A title has few words, so a long line needs no closer look.
        line = _words(text[start:end]) if end - start <= 200 else text[start : start + 1].encode()
        if line and not (line.count(b" ") < _TITLE_WORDS and _TITLE.fullmatch(line)):
            return text[start:]
        start = end + 1
    return text[start:] if text[start:].strip() and not _TITLE.fullmatch(_words(text[start:])) else text


def canonical(text: str | None) -> bytes:
    """The words of a text in lower case, without titles, copyright lines, punctuation or spelling variants."""
    if not text:
        return b""
    if "\u00a9" in text or "(c)" in (low := text.lower()) or "copyright" in low:
        text = _COPYRIGHT_LINE.sub(" ", text)
    if not text.isascii():
        text = _TYPOGRAPHIC.sub(" ", text)
    return _words(_without_title(text))


def _digest(text: str | None) -> bytes | None:
    form = canonical(text)
    return hashlib.blake2b(form, digest_size=16).digest() if form else None


def text_digests(texts: pa.Array) -> pa.Array:
    """The digest of each whole text, followed by those of its lines if it has several."""
    out = []
    for text in texts.to_pylist():
        lines = (text or "").split("\n")
        out.append([_digest(text), *(map(_digest, lines) if len(lines) > 1 else ())])
    return pa.array(out, pa.list_(pa.binary()))


def license_matches(documents: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """(doc_id, line, license) for each known licence text; line 0 is the whole document.

    ``texts`` (license, text) replaces the built-in list. Lines count from 1. Where two licences
    share a text, the first by name is given.
    """
    spark = documents.sparkSession
    digests = F.arrow_udf(text_digests, "array<binary>")
    built_in = texts is None
    if built_in:
        texts = spark.createDataFrame(KNOWN_TEXTS, "license string, text string")
    known = texts.select("license", F.get(digests("text"), F.lit(0)).alias("digest")).where("digest is not null")
    if built_in:
        longer = spark.createDataFrame(KNOWN_DIGESTS, "license string, digest string")
        known = known.union(longer.select("license", F.unhex("digest")))
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    parts = documents.select("doc_id", F.posexplode(digests("text")).alias("line", "digest"))
    return parts.join(known, "digest").select("doc_id", "line", "license")
