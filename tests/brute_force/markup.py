"""A minimal DOM tree built with the standard library's HTML parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
TAGS_CLOSED_BY_SIBLING = {"dd", "dt", "li", "option", "p", "td", "th", "tr"}


@dataclass(eq=False)
class Node:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def __getitem__(self, name):
        return self.attributes.get(name) or ""

    def below(self, tag=None, *classes):
        """Yield all descendants that match the tag and any of the CSS classes, if given."""
        for child in self.children:
            if isinstance(child, Node):
                if tag in (None, child.tag) and (
                    not classes or set(classes) & set(child["class"].split())
                ):
                    yield child
                yield from child.below(tag, *classes)

    def part(self, tag, *classes):
        """Return the first matching descendant, or an empty node if there is none."""
        return next(self.below(tag, *classes), Node())

    def texts(self, skip=None):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child is not skip and child.tag not in ("script", "style"):
                yield from child.texts(skip)

    def text(self, separator, skip=None):
        return separator.join(
            fragment.strip() for fragment in self.texts(skip) if fragment.strip()
        )


class _TreeBuilder(HTMLParser):
    """Build a Node tree. The parser may emit text in several chunks, so chunks with no markup between them are merged."""

    def __init__(self):
        super().__init__()
        self.path = [Node()]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if tag in TAGS_CLOSED_BY_SIBLING and self.path[-1].tag == tag:
            self.path.pop()
        node = Node(tag, dict(attrs))
        self.path[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_comment

    def handle_data(self, data):
        children = self.path[-1].children
        children.append(children.pop() + data if self.in_text else data)
        self.in_text = True


def parse(body):
    builder = _TreeBuilder()
    builder.feed(body or "")
    builder.close()
    return builder.path[0]
