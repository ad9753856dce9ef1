"""A second tree builder on the standard library's HTML tokenizer, used as an
independent check of the page parser's regex tokenizer."""

from html.parser import HTMLParser

from rentscope.functions.cards import (CARD_CLASS, CLOSES_P, SCOPE_BOUNDARY, VOID, Node,
                                       card_fields)


class StdlibTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _in_scope(self, tag, extra=frozenset()):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in SCOPE_BOUNDARY or t in extra:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._in_scope("p", frozenset(("button",)))
            if i > 0:
                del self.stack[i:]
        if tag == "li":
            i = self._in_scope("li", frozenset(("ul", "ol")))
            if i > 0:
                del self.stack[i:]
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in reversed(attrs)}, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        extra = frozenset(("button",)) if tag == "p" else (
            frozenset(("ul", "ol")) if tag == "li" else frozenset())
        i = self._in_scope(tag, extra)
        if i > 0:
            del self.stack[i:]

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def stdlib_cards(page):
    if not page:
        return []
    b = StdlibTreeBuilder()
    b.feed(page)
    b.close()
    return [card_fields(n) for n in b.root.iter() if n.tag == "div" and CARD_CLASS in n.classes()]
