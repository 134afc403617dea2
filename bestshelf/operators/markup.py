"""Finding tags in markup, in time that grows with its length however broken it is.

Self-contained, so it can be shipped to executors by value.
"""

from __future__ import annotations

import re

# A tag without '<' and '>' in its attributes: the usual case, decided by the next such mark.
_PLAIN_TAG = re.compile(
    r"""<(/?)([A-Za-z][^\t\n\f\r />]*+)([^<>"']*+(?:"[^<>"]*+"[^<>"']*+|'[^<>']*+'[^<>"']*+)*+)>""")
_TAG_NAME = re.compile(r"<(/?)([A-Za-z][^\t\n\f\r />]*+)")
_MARK = re.compile(r"""[>"']""")


class TagReader:
    """Reads the tags of one text; ask for positions in ascending order."""

    def __init__(self, html: str):
        self.html = html
        # The mark that ends a tag or opens a quote, next after ``_searched``.
        self._searched, self._mark = 0, -1
        # Where a tag ends that meets a mark outside quotes; -1 if it never does.
        self._ends = {}

    def read(self, lt: int):
        """(slash, name, attributes, end) of the tag at ``lt``, or None if none is complete."""
        plain = _PLAIN_TAG.match(self.html, lt)
        if plain is not None:
            return plain[1], plain[2], plain[3], plain.end()
        name = _TAG_NAME.match(self.html, lt)
        if name is None:
            return None
        end = self._tag_end(name.end())
        return None if end < 0 else (name[1], name[2], self.html[name.end():end], end + 1)

    def _tag_end(self, pos: int) -> int:
        html, met = self.html, []
        while True:
            if not self._searched <= pos <= self._mark:
                found = _MARK.search(html, pos)
                self._searched, self._mark = pos, found.start() if found else len(html)
            mark = self._mark
            if mark == len(html):
                end = -1
            elif mark in self._ends:
                end = self._ends[mark]
            else:
                met.append(mark)
                if html[mark] != ">":
                    close = html.find(html[mark], mark + 1)
                    if close >= 0:
                        pos = close + 1
                        continue
                    end = -1
                else:
                    end = mark
            for mark in met:
                self._ends[mark] = end
            return end
