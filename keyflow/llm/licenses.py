"""License detection by ordered signature rules.

Rules are typical sentences of license texts, and regular expressions for
grants, tags and names. They hold single spaces and match any white space
between words, also over line ends inside a comment. A rule runs only on texts
that hold its keyword. Where detections overlap, a rule of
higher priority wins, and a detection inside another one is dropped. Three
plain phrases are also counted word by word.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.license_texts import SENTENCES
from keyflow.llm.text_blocks import ALNUM_WORDS, LOWER, Block, Words, blocks, find_words, hash_spans, hash_texts
from keyflow.session import read_table

#: Phrases counted word by word, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Label, keyword that a text must hold, pattern of the license's name.
LICENSES = (
    ("0bsd", "bsd", r"(?:0bsd|bsd zero[ -]clause)"),
    ("afl-3.0", "academic free", r"academic free licen[cs]e(?:,? v(?:ersion )?\.?3(?:\.0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero (?:general public licen[cs]e|gpl)(?:,? v(?:ersion )?\.?3(?:\.0)?)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?:[ -]?(?:v(?:ersion )?)?3(?:\.0)?)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e,? v(?:ersion )?\.?1\.1"),
    ("apache-2.0", "apache", r"apache (?:software )?(?:licen[cs]e)?[ ,]*(?:v(?:ersion )?\.?)?2(?:\.0)?"),
    ("apsl-2.0", "apple", r"apple public source licen[cs]e"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e(?:,? (?:v(?:ersion )?\.?)?2(?:\.0)?)?"),
    ("beerware", "beer", r"beer-?ware licen[cs]e"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:bsd[ -]2[ -]clause|2[ -]clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd[ -]3[ -]clause|3[ -]clause bsd|new bsd|modified bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd[ -]4[ -]clause|4[ -]clause bsd|original bsd)(?: licen[cs]e)?"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e"),
    ("busl-1.1", "business source", r"business source licen[cs]e"),
    ("cc0-1.0", "cc0", r"cc0(?:[ -]1\.0)?"),
    ("cc-by-2.0", "cc", r"(?:cc[ -]by|creative commons attribution)[ -]2\.0"),
    ("cc-by-3.0", "cc", r"cc[ -]by[ -]3\.0"),
    ("cc-by-4.0", "cc", r"cc[ -]by[ -]4\.0"),
    ("cc-by-nc-3.0", "cc", r"cc[ -]by-nc[ -]3\.0"),
    ("cc-by-nc-4.0", "cc", r"cc[ -]by-nc[ -]4\.0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc[ -]by-nc-nd[ -]4\.0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc[ -]by-nc-sa[ -]4\.0"),
    ("cc-by-nd-4.0", "cc", r"cc[ -]by-nd[ -]4\.0"),
    ("cc-by-sa-3.0", "cc", r"cc[ -]by-sa[ -]3\.0"),
    ("cc-by-sa-4.0", "cc", r"cc[ -]by-sa[ -]4\.0"),
    ("cc-attribution", "creative commons", r"creative commons attribution(?: licen[cs]e)?"),
    ("cc-noncommercial", "creative commons", r"creative commons attribution[- ]non-?commercial(?: licen[cs]e)?"),
    ("cc-sharealike", "creative commons", r"creative commons attribution[- ]share-?alike(?: licen[cs]e)?"),
    ("cddl-1.0", "distribution license", r"common development and distribution license"),
    ("cecill-2.1", "cecill", r"cecill(?: free software licen[cs]e)?"),
    ("cpal-1.0", "common public attribution", r"common public attribution licen[cs]e"),
    ("ecl-2.0", "educational community", r"educational community licen[cs]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e,? (?:- )?v(?:ersion )?\.? ?1(?:\.0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e(?:,? (?:- )?v(?:ersion )?\.? ?2(?:\.0)?)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e"),
    ("fsfap", "copying and distribution", r"copying and distribution of this file"),
    ("gfdl-1.3", "documentation license", r"(?:gnu )?free documentation license"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e,? v(?:ersion )?\.?2(?:\.0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e,? v(?:ersion )?\.?3(?:\.0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gplv2", "gpl", r"gpl[ -]?v?2(?:\.0)?"),
    ("gplv3", "gpl", r"gpl[ -]?v?3(?:\.0)?"),
    ("hpnd", "historical permission", r"historical permission notice"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[cs]e,? v(?:ersion )?\.?2\.1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[cs]e,? v(?:ersion )?\.?3(?:\.0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl[ -]?(?:v(?:ersion )?)?2(?:\.0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl[ -]?(?:v(?:ersion )?)?2\.1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl[ -]?(?:v(?:ersion )?)?3(?:\.0)?"),
    ("lppl-1.3c", "latex", r"latex project public licen[cs]e"),
    ("mit", "mit", r"(?:mit|expat) licen[cs]e"),
    ("mit-0", "mit", r"mit no attribution(?: licen[cs]e)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e,? v(?:ersion )?\.?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e(?:,? v(?:ersion )?\.?2(?:\.0)?)?"),
    ("mpl-1.1", "mpl", r"mpl[ -]?v?1\.1"),
    ("mpl-2.0", "mpl", r"mpl[ -]?v?2(?:\.0)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois/?)?ncsa open source licen[cs]e"),
    ("odbl-1.0", "database license", r"open (?:data commons open )?database license"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[cs]e"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e"),
    ("osl-3.0", "open software", r"open software licen[cs]e"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication(?: and licen[cs]e)?"),
    ("php-3.01", "php", r"php licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("psf-2.0", "python software", r"python software foundation licen[cs]e"),
    ("qpl-1.0", "q public", r"q public licen[cs]e"),
    ("sspl-1.0", "server side", r"server side public licen[cs]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[cs]e"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[cs]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e"),
    ("zpl-2.1", "zope", r"zope public licen[cs]e"),
)

#: Licenses named like software, with the patterns that tell them from it where nothing else speaks of a license.
NAMED_LIKE_SOFTWARE = {
    "apache-2.0": r"(?:apache (?:software )?licen[cs]e[ ,]*(?:v(?:ersion )?\.?)?2(?:\.0)?|apache[ -](?:v(?:ersion )?\.?)?2(?:\.0)? licen[cs]e|apache-2\.0)",
    "bsd-2-clause": r"(?:(?:bsd[ -]2[ -]clause|2[ -]clause bsd)(?: licen[cs]e)?|(?:simplified |free)bsd licen[cs]e)",
    "bsd-3-clause": r"(?:(?:bsd[ -]3[ -]clause|3[ -]clause bsd)(?: licen[cs]e)?|(?:new|modified) bsd licen[cs]e)",
    "bsd-4-clause": r"(?:(?:bsd[ -]4[ -]clause|4[ -]clause bsd)(?: licen[cs]e)?|original bsd licen[cs]e)",
}

#: Keyword and pattern around a license's name or sentence, from the strongest evidence to the weakest, with its confidence.
FORMS = (
    ("spdx", r"spdx-license-identifier: ?\(*{id}(?:-only|-or-later|\+)?(?![\w+-]|\.\w)", 1.0),
    ("", "{sentence}", 0.95),
    ("under", r"(?:licen[cs]ed|released|distributed|available|published|provided|shared) under (?:the )?(?:terms of )?(?:the )?{name}\b", 0.95),
    ("", r"(?:licen[cs]e|licencia|lizenz|licence) ?: *(?:the )?{name}\b", 0.8),
    ("", r"\b{alone}\b", 0.6),
)

#: Notices that name no license: label, keyword, pattern, confidence.
NOTICES = (
    ("reserved", "reserved", r"\ball rights reserved\b", 0.9),
    ("proprietary", "proprietary", r"\bproprietary and confidential\b", 0.9),
    ("no-redistribution", "redistribut", r"\b(?:may not|do not|not to) (?:be )?redistribut\w*", 0.8),
    ("copyright", "copyright", r"\bcopyright (?:\(c\)|©)? ?(?:19|20)\d\d\b", 0.5),
    ("public-domain", "public domain", r"\b(?:in|into|to) the public domain\b", 0.7),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    priority: int
    confidence: float


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules by priority: every license in every form, then the notices."""
    out = []
    for priority, (word, form, confidence) in enumerate(FORMS):
        if "{id}" in form:
            for label in sorted({label for label, _, _ in LICENSES} | set(SENTENCES)):
                out.append(Rule(label, (word, label), re.compile(form.replace("{id}", re.escape(label))), priority, confidence))
        elif "{sentence}" in form:
            out += [Rule(label, (text,), re.compile(re.escape(text)), priority, confidence) for label, texts in SENTENCES.items() for text in texts]
        else:
            out += [Rule(label, (keyword, word), re.compile(form.replace("{name}", f"(?:{name})").replace("{alone}", f"(?:{NAMED_LIKE_SOFTWARE.get(label, name)})")), priority, confidence) for label, keyword, name in LICENSES]
    out += [Rule(label, (keyword,), re.compile(pattern), len(FORMS), confidence) for label, keyword, pattern, confidence in NOTICES]
    return tuple(out)


#: White space other than a single space, with the comment signs that begin the next line.
_GAP = re.compile(r"(?:[^\S ]| \s)(?:[\s*#/;%>|!]|--)*")


@lru_cache(maxsize=1)
def _gate() -> str:
    """Matches every text in which a rule's first keyword stands, whatever white space it holds.
    Three words of a keyword tell enough; whole sentences are slow to look for."""
    return "|".join(sorted({"[^a-z0-9]+".join(map(re.escape, r.keywords[0].split(" ")[:3])) for r in rules()}))


def _single_spaced(text: str) -> tuple[str, list[int], list[int]]:
    """``text`` with one space for each gap, the places behind the gaps, and how far the text moved there."""
    parts, places, moves, at, size = [], [0], [0], 0, 0
    for gap in _GAP.finditer(text):
        parts += [text[at : gap.start()], " "]
        size += gap.start() - at + 1
        at = gap.end()
        places.append(size)
        moves.append(at - size)
    return "".join(parts) + text[at:], places, moves


def detect(text: str) -> list[tuple[int, int, Rule]]:
    """Detections in lower-cased text as (start, end, rule), in order.

    By priority, then length: a detection is kept unless it overlaps one that
    was kept before it, or lies inside a longer one of any priority.
    """
    text, places, moves = _single_spaced(text)
    present: dict[str, bool] = {"": True}
    found = []
    for rule in rules():
        for word in rule.keywords:
            if word not in present:
                present[word] = word in text
        if all(present[word] for word in rule.keywords):
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(text)]
    found.sort(key=lambda f: (f[0], -f[1], f[2].priority))
    outer, reach = [], -1
    for f in found:
        if f[1] > reach:
            outer.append(f)
            reach = f[1]
    outer = [(a + moves[bisect_right(places, a) - 1], b + moves[bisect_right(places, b - 1) - 1], rule) for a, b, rule in outer]
    kept: list[tuple[int, int, Rule]] = []
    # of overlapping neighbours the higher priority stays; outer ones ascend in both start and end
    for f in outer:
        while kept and f[0] < kept[-1][1] and f[2].priority < kept[-1][2].priority:
            kept.pop()
        if not kept or f[0] >= kept[-1][1]:
            kept.append(f)
    return kept


RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()), T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("spans", T.StringType()),
])


def _phrase_places(block: Block, words: Words, hashes: np.ndarray, phrase: str) -> tuple[np.ndarray, np.ndarray]:
    """Block row and word number (from 0) of every place where ``phrase`` stands."""
    wanted = hash_texts(phrase.split())
    at = np.flatnonzero(hashes == wanted[0])
    rows = np.searchsorted(words.of_row, at, side="right") - 1
    fits = at + len(wanted) <= words.of_row[rows + 1]
    at, rows = at[fits], rows[fits]
    for k in range(1, len(wanted)):
        same = hashes[at + k] == wanted[k]
        at, rows = at[same], rows[same]
    return rows, at - words.of_row[rows]


@F.arrow_udf(RESULT)
def license_marks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Phrase places and rule detections of each text.

    ``labels`` joins the labels of both; ``score`` is the confidence of the
    strongest detection, 0 without any; ``spans`` lists detections as
    label:start:end in code points of the lower-cased text. Null reads as empty.
    """
    for column in texts:
        n = len(column)
        n_words, n_base = np.zeros(n, np.int64), np.zeros(n, np.int64)
        first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        base: dict[int, set[str]] = {}
        for block in blocks(column):
            words = find_words(block, ALNUM_WORDS)
            hashes = hash_spans(LOWER[block.data], words.starts, words.ends)
            n_words[block.first : block.first + block.rows] = np.diff(words.of_row)
            for phrase, label in PHRASES:
                rows, at = _phrase_places(block, words, hashes, phrase)
                rows = rows + block.first
                np.add.at(n_base, rows, 1)
                np.minimum.at(first, rows, at)
                np.maximum.at(last, rows, at)
                for row in np.unique(rows).tolist():
                    base.setdefault(row, set()).add(label)
        lowered = pc.ascii_lower(pc.fill_null(column, ""))
        labels, base_labels, score, spans = [""] * n, [""] * n, np.zeros(n), [""] * n
        maybe = pc.match_substring_regex(lowered, _gate()).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(maybe | (n_base > 0)).tolist():
            found = detect(lowered[row].as_py())
            own = base.get(row, set())
            base_labels[row] = ",".join(sorted(own))
            labels[row] = ",".join(sorted(own | {r.label for _, _, r in found}))
            score[row] = max([r.confidence for _, _, r in found] + [0.9] * bool(own), default=0.0)
            spans[row] = ",".join(f"{r.label}:{a}:{b}" for a, b, r in found)
        none = n_base == 0
        yield pa.StructArray.from_arrays(
            [pa.array(n_words), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none), pa.array(base_labels), pa.array(labels), pa.array(score), pa.array(spans)],
            RESULT.names,
        )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and detected licenses of every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", license_marks("text").alias("m")).select("doc_id", "m.*")
