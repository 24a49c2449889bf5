"""License scans: license templates with optional and replaceable regions as word automata.

A template is license wording in the usual template markup:

    <<beginOptional>> words that may be left out <<endOptional>>
    <<var;name="holder";words="0,20">>   any 0 to 20 words

Everything else is mandatory and has to stand in the text word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.llm.texts import folded_words, per_text, utf8, with_fields

#: Phrases that name a license, and the label of each.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;name="work";words="1,12">> <<beginOptional>>(the "Software")<<endOptional>>, to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
    the following conditions: The above copyright notice and this permission notice <<beginOptional>>(including the
    next paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software. THE
    SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    <<var;name="liable";words="1,30">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:"""
_BSD_SOURCE = """<<var;name="bullet";words="0,1">> Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer."""
_BSD_BINARY = """<<var;name="bullet";words="0,1">> Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ADVERTISING = """<<var;name="bullet";words="0,1">> All advertising materials mentioning features or use of this
    software must display the following <<var;name="acknowledgement";words="1,1">>: This product includes software
    developed by <<var;name="developer";words="1,40">>"""
_BSD_ENDORSEMENT = "be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_NEITHER_NAME = f"""<<var;name="bullet";words="0,1">> Neither the <<var;name="holder";words="1,30">> nor the
    <<var;name="contributors";words="1,30">> may {_BSD_ENDORSEMENT}"""
_BSD_NO_NAME = f"""<<var;name="bullet";words="0,1">> The <<var;name="holder";words="1,30">> may not {_BSD_ENDORSEMENT}"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;name="holder";words="1,30">> "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;name="liable";words="1,30">> BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
    OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(*conditions: str) -> str:
    return " ".join([_BSD_GRANT, *conditions, _BSD_DISCLAIMER])


#: License notices and whole permission texts, by label; a tuple holds wordings of one license.
TEMPLATES = {
    "gpl-3.0": """<<beginOptional>>licensed<<endOptional>> under <<beginOptional>>the terms of<<endOptional>> the
        GNU General Public License
        <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
        <<beginOptional>>either<<endOptional>> version 3""",
    "gpl-2.0": """<<beginOptional>>licensed<<endOptional>> under <<beginOptional>>the terms of<<endOptional>> the
        GNU General Public License
        <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
        <<beginOptional>>either<<endOptional>> version 2""",
    "apache-2.0": "licensed under the Apache License <<beginOptional>>version<<endOptional>> 2.0",
    "cc-by-4.0": """licensed under <<beginOptional>>a<<endOptional>> CC BY
        <<beginOptional>>license<<endOptional>> 4.0""",
    "cc-by-nc-4.0": "licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under <<beginOptional>>a<<endOptional>> CC BY-SA 4.0",
    "mit-notice": """<<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>> under the
        <<beginOptional>>terms of the<<endOptional>> MIT License""",
    "mit-text": tuple(
        _MIT.replace("sublicense", lend).replace("NONINFRINGEMENT", respect)
        for lend in ("sublicense", "sub-license", "sublicence")
        for respect in ("NONINFRINGEMENT", "NON-INFRINGEMENT")
    ),
    "bsd-1-clause": _bsd(_BSD_SOURCE),
    "bsd-2-clause": _bsd(_BSD_SOURCE, _BSD_BINARY),
    "bsd-3-clause": (_bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_NEITHER_NAME), _bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_NO_NAME)),
    "bsd-3-clause-clear": _bsd(
        _BSD_SOURCE, _BSD_BINARY, _BSD_NEITHER_NAME,
        "NO EXPRESS OR IMPLIED LICENSES TO ANY PARTY'S PATENT RIGHTS ARE GRANTED BY THIS LICENSE.",
    ).replace("are permitted", "are permitted (subject to the limitations in the disclaimer below)"),
    "bsd-4-clause": (
        _bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_ADVERTISING, _BSD_NEITHER_NAME),
        _bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_ADVERTISING, _BSD_NO_NAME),
    ),
}

#: Typographic quotes, dashes, bullets and spaces, which stand for ASCII punctuation in license texts.
_TYPOGRAPHY = re.compile(rb"\xe2\x80[\x90-\xba]|\xc2[\xa0\xab\xb7\xbb]")
_MARKUP = re.compile(r"<<(.*?)>>", re.S)


@dataclass(frozen=True)
class WordAutomaton:
    """A template as a chain of places; `words[i]` is the word that leads from place i to the
    next (None: any word) and `reach[i]` all places open once i is reached."""

    words: tuple[bytes | None, ...]
    reach: tuple[frozenset[int], ...]

    @classmethod
    def compile(cls, template: str) -> WordAutomaton:
        words: list[bytes | None] = []
        skips: list[tuple[int, int]] = []
        opened: list[int] = []
        for k, part in enumerate(_MARKUP.split(template)):
            if k % 2 == 0:
                words += folded_words(part.encode())
            elif part == "beginOptional":
                opened.append(len(words))
            elif part == "endOptional" and opened:
                skips.append((opened.pop(), len(words)))
            elif part.startswith("var") and (bounds := re.search(r'words="(\d+),(\d+)"', part)):
                least, most = map(int, bounds.groups())
                start = len(words)
                words += [None] * most
                skips += [(place, start + most) for place in range(start + least, start + most)]
            else:
                raise ValueError(f"unknown or unbalanced template markup: <<{part}>>")
        if opened:
            raise ValueError("an optional region of the template has no end")
        reach: list[frozenset[int]] = [frozenset()] * (len(words) + 1)
        for place in range(len(words), -1, -1):
            reach[place] = frozenset({place}).union(*(reach[to] for start, to in skips if start == place and to > place))
        if len(words) in reach[0]:
            raise ValueError("a template needs a mandatory word")
        return cls(tuple(words), tuple(reach))

    def first_words(self) -> set[bytes | None]:
        return {self.words[place] for place in self.reach[0]}

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's wording stands in `words` from `start` on."""
        places, end = self.reach[0], len(self.words)
        for word in words[start : start + end]:
            open_to = [self.reach[p + 1] for p in places if p < end and self.words[p] in (None, word)]
            if not open_to:
                return False
            places = frozenset().union(*open_to)
            if end in places:
                return True
        return False


def _by_first_word(templates: Iterable[tuple[str, str]]) -> dict[bytes, list[tuple[WordAutomaton, str]]]:
    """Automata of (template, label) pairs with their labels, by the words they can start with."""
    starting: dict[bytes, list] = {}
    for template, label in templates:
        automaton = WordAutomaton.compile(template)
        for word in automaton.first_words():
            if word is None:
                raise ValueError("a template must not start with a replaceable region")
            starting.setdefault(word, []).append((automaton, label))
    return starting


def _matches(starting: dict[bytes, list[tuple[WordAutomaton, str]]], words: list[bytes]) -> Iterator[tuple[int, str]]:
    """Start and label of every template that stands in `words`."""
    for i in [i for i, word in enumerate(words) if word in starting]:
        for automaton, label in starting[words[i]]:
            if automaton.accepts(words, i):
                yield i, label


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    mentions: dict[str, str] = MENTIONS,
    templates: dict[str, str | tuple[str, ...]] = TEMPLATES,
) -> DataFrame:
    """Find license mentions and license templates in every whole text.

    Adds n_words, n_base (places where a phrase of `mentions` stands), first_word and
    last_word (its smallest and largest start; null without one), base_labels, labels
    (those of templates too; both distinct, sorted, comma-joined) and score: 1 where a
    whole template is found, 0.5 for a mere mention, else 0. Templates take typographic
    punctuation for ASCII punctuation. A null or empty text has no words and no labels.
    """
    wordings = [(t, label) for label, ts in templates.items() for t in ([ts] if isinstance(ts, str) else ts)]
    naming, licensing = _by_first_word(mentions.items()), _by_first_word(wordings)

    def scan(data: bytes) -> tuple:
        words = folded_words(data)
        plain = _TYPOGRAPHY.sub(b" ", data)
        hits = list(_matches(naming, words))
        places, base = [i for i, _ in hits], {label for _, label in hits}
        found = {label for _, label in _matches(licensing, words if plain == data else folded_words(plain))}
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | found)), 1.0 if found else 0.5 if base else 0.0,
        )

    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    return with_fields(docs, per_text(scan, fields)(utf8(F.col(text))))
