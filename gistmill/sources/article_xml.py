"""Parse article XML into nested columns.

Spark's built-in XML functions either fail the job on a malformed file or lose the order of mixed
content, so the parser runs in Python. It only flattens the tree: all text processing rules are
Spark expressions in `gistmill.functions`.

Elements are matched by local name, ignoring namespaces. External resources are never fetched:
referencing a DTD is safe, but using an entity not defined in the file itself is a parse error.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

from pyspark.sql import DataFrame

from gistmill.sources.batches import flat_map
from gistmill.sources.tree import read_file, get_read_thread_count
from gistmill.storage.location import Location

# XML tags and attributes recognized by the parser.
ID_TAG = "article-id"
ID_TYPE_ATTRIBUTE = "pub-id-type"
ABSTRACT, BODY = PARTS = ("abstract", "body")
PROSE_TAGS = ("title", "p")

_IDS = "array<struct<id_type string, value string>>"
_ITEMS = "array<struct<node int, depth int, kind string, text string>>"
_SECTIONS = f"array<struct<tag string, items {_ITEMS}>>"

# Raised for malformed XML and for unknown or unsupported encodings.
_PARSE_ERRORS = (ElementTree.ParseError, expat.ExpatError, LookupError, ValueError)

_STANDARD_ENTITIES = ("amp", "lt", "gt", "quot", "apos")
_CUSTOM_ENTITY = re.compile(f"&(?!#|(?:{'|'.join(_STANDARD_ENTITIES)});)".encode())

_MAX_CACHED_NAMES = 10_000
_BLOCK_BYTES = 1 << 20

# Either the name of an XML column, or the folder that each row's `path` is relative to.
XmlSource = str | Location

_ElementIndex = dict[str, list[Element]]


def parse_articles(
    files: DataFrame, xml: XmlSource = "content", parts: Collection[str] = PARTS
) -> DataFrame:
    """Replace the binary or string column `xml` with the parsed article structure.

    If `xml` is a folder, each file is streamed to the parser without being loaded into a column.

    The new columns are:

    - `parse_error`: the read or parse error, or null. On error, the other new columns are null.
    - `ids`: the `(id_type, value)` of each article ID, in document order.
    - `abstract_sections` and `body_sections`, if requested in `parts`: a `(tag, items)` for each
      child of the first matching element, or null if no element matches.

    A section's `items` list its descendants in document order. A title or paragraph produces one
    item per direct text node, with its tag name as `kind`, and its children are skipped. Any other
    node produces one item without text, and its children are traversed. `node` identifies a node
    within its section, and `depth` is 1 for the section's direct children.

    All other columns pass through the Python worker, so select the ones you need first.
    """
    parts, is_file_source = tuple(parts), isinstance(xml, Location)
    parse = partial(_parse_file, xml) if is_file_source else _parse_content

    def parse_row(source: bytes | str | None) -> list[tuple]:
        try:
            elements = parse(source)
        except _PARSE_ERRORS as error:
            return [(str(error), None, *(None for _ in parts))]
        sections = [
            _sections(elements[part][0]) if elements[part] else None for part in parts
        ]
        return [(None, list(map(_extract_typed_id, elements[ID_TAG])), *sections)]

    columns = [
        "parse_error string",
        f"ids {_IDS}",
        *(f"{p}_sections {_SECTIONS}" for p in parts),
    ]
    if is_file_source:
        return flat_map(
            files,
            parse_row,
            ["path"],
            ", ".join(columns),
            threads=get_read_thread_count(xml),
        )
    return flat_map(files, parse_row, [xml], ", ".join(columns), drop=[xml])


def text_by_tag(files: DataFrame, xml: str = "content") -> DataFrame:
    """Explode the `xml` column into one row per `part` and `tag` that has direct text nodes.

    `kept_text` concatenates the text nodes that `parse_articles` includes in a section, and
    `lost_text` concatenates the rest. Files that fail to parse produce no rows.
    """

    def extract_text_rows(content: bytes | str | None) -> list[tuple]:
        try:
            elements = _parse_content(content)
        except _PARSE_ERRORS:
            return []
        present_parts = [part for part in PARTS if elements[part]]
        return [
            (part, *row)
            for part in present_parts
            for row in _text_by_tag(elements[part][0])
        ]

    schema = "part string, tag string, kept_text string, lost_text string"
    return flat_map(files, extract_text_rows, [xml], schema, drop=[xml])


class _LocalNameCache(dict):
    """Cache mapping tags to local names, or to None for comments and processing instructions."""

    def __missing__(self, tag: object) -> str | None:
        if len(self) >= _MAX_CACHED_NAMES:
            self.clear()
        name = self[tag] = tag.rpartition("}")[2] if isinstance(tag, str) else None
        return name


_LOCAL_NAME_CACHE = _LocalNameCache()


def _parse_content(content: bytes | str | None) -> _ElementIndex:
    if content is None:
        raise ValueError("the file could not be read")
    return _parse_and_index(lambda: [content])


def _parse_file(folder: Location, path: str | None) -> _ElementIndex:
    def read_blocks(stream: BinaryIO) -> Iterator[bytes]:
        stream.seek(0)
        return iter(partial(stream.read, _BLOCK_BYTES), b"")

    elements = read_file(
        folder, path, lambda stream: _parse_and_index(partial(read_blocks, stream))
    )
    return elements or _parse_content(None)


def _parse_and_index(read_blocks: Callable[[], Iterable[bytes | str]]) -> _ElementIndex:
    """Parse XML and index the ID, abstract and body elements below the root, in document order."""
    builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    parser = ElementTree.XMLParser(target=builder)
    may_have_entities = False
    for block in read_blocks():
        parser.feed(block)
        if _CUSTOM_ENTITY.search(block.encode() if isinstance(block, str) else block):
            may_have_entities = True
    root = parser.close()
    if may_have_entities:
        _check_attribute_entities(read_blocks())
    elements = {name: [] for name in (ID_TAG, *PARTS)}
    for node in islice(root.iter(), 1, None):
        if (name := _LOCAL_NAME_CACHE[node.tag]) in elements:
            elements[name].append(node)
    return elements


def _check_attribute_entities(blocks: Iterable[bytes | str]) -> None:
    """Reject undefined entities in attributes, which the parser skips if a DTD is referenced."""
    defined, markup = set(_STANDARD_ENTITIES), []
    parser = expat.ParserCreate()
    parser.EntityDeclHandler = (
        lambda name, is_parameter, *_: is_parameter or defined.add(name)
    )
    parser.DefaultHandlerExpand, parser.EndDoctypeDeclHandler = (
        markup.append,
        markup.clear,
    )
    parser.CommentHandler = parser.ProcessingInstructionHandler = lambda *_: None
    parser.CharacterDataHandler = lambda _: None
    for block in blocks:
        parser.Parse(block)
    parser.Parse(b"", True)
    if undefined := set(re.findall("&([^#;]+);", "".join(markup))) - defined:
        raise ValueError(f"undefined entity &{min(undefined)}; in an attribute")


def _extract_typed_id(node: Element) -> tuple[str | None, str | None]:
    return node.get(ID_TYPE_ATTRIBUTE), next(iter(_direct_text_nodes(node)), None)


def _sections(part: Element) -> list[tuple]:
    sections = []
    for section in part[:]:
        items = []
        for node_idx, (node, name, depth) in enumerate(_walk(section)):
            if name in PROSE_TAGS:
                items += [
                    (node_idx, depth, name, text) for text in _direct_text_nodes(node)
                ]
            else:
                items.append((node_idx, depth, None, None))
        sections.append((_LOCAL_NAME_CACHE[section.tag], items))
    return sections


def _text_by_tag(part: Element) -> list[tuple[str, str, str]]:
    prose_nodes = {
        node
        for section in part[:]
        for node, name, _ in _walk(section)
        if name in PROSE_TAGS
    }
    texts = defaultdict(lambda: ([], []))
    for node in part.iter():
        if (name := _LOCAL_NAME_CACHE[node.tag]) and (
            text_nodes := _direct_text_nodes(node)
        ):
            retained, dropped = texts[name]
            (retained if node in prose_nodes else dropped).extend(text_nodes)
    return [
        (name, "".join(retained), "".join(dropped))
        for name, (retained, dropped) in texts.items()
    ]


def _walk(section: Element) -> Iterator[tuple[Element, str | None, int]]:
    """Yield descendants depth-first, to any depth, without descending into titles or paragraphs."""
    stack = [(child, 1) for child in section[::-1]]
    while stack:
        node, depth = stack.pop()
        name = _LOCAL_NAME_CACHE[node.tag]
        yield node, name, depth
        if name not in PROSE_TAGS:
            stack += [(child, depth + 1) for child in node[::-1]]


def _direct_text_nodes(node: Element) -> list[str]:
    tails = [tail for child in node[:] if (tail := child.tail)]
    return [node.text, *tails] if node.text else tails
