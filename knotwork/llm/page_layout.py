"""Match a page against its host's equivalence classes and extract its main text."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from knotwork.llm.markup import CONTAINERS, Element, Token

# The main element is the innermost container with at least this fraction of the page's content.
_MAIN_SHARE = 0.8

# The gap after a template token, as (class ID, rank of the token within the class).
Slot = tuple[int, int]


class TemplateMatch(NamedTuple):
    """The IDs of the classes a page violates, and its non-template blocks with their slots."""

    broken: set[int]
    blocks: list[tuple[Token, Slot | None]]


class Template:
    """A host's equivalence classes as ordered token keys, in descending order of priority."""

    def __init__(self, classes: Sequence[Mapping]):
        self._strength = {
            eq_class["class_id"]: -index for index, eq_class in enumerate(classes)
        }
        self._ranks = {
            key: (eq_class["class_id"], rank, rank == len(eq_class["tokens"]) - 1)
            for eq_class in classes
            for rank, key in enumerate(eq_class["tokens"])
        }
        self._slots = {
            (eq_class["class_id"], slot["gap"]): slot
            for eq_class in classes
            for slot in eq_class.get("slots") or ()
        }

    def fit(self, tokens: Sequence[Token]) -> TemplateMatch:
        """Match the template to a page, excluding out-of-order or improperly nested classes."""
        broken_ids = set()
        while isinstance(result := self._nest(tokens, broken_ids), int):
            broken_ids.add(result)
        return TemplateMatch(broken_ids, result)

    def main_text(self, tokens: Sequence[Token]) -> str:
        """Return the content blocks of the page's main element, one per line.

        Each block is weighted by its slot's average amount of new text on this host. A block with
        no slot, e.g. on a host with few pages, is weighted by the length of its non-link text.
        """
        blocks, weights = [], []
        for block, slot_key in self.fit(tokens).blocks:
            slot = self._slots.get(slot_key)
            is_boilerplate = slot and slot["is_stock"] and not block.element.is_prose
            if not block.element.is_furniture and not is_boilerplate:
                blocks.append(block)
                weights.append(
                    slot["weight"] if slot else len(block.text) - block.link_chars
                )
        main_element = _find_main_element(blocks, weights)
        in_main = [
            main_element in _self_and_ancestors(block.element) for block in blocks
        ]
        title_indices = [
            index for index, block in enumerate(blocks) if block.element.tag == "h1"
        ]
        if any(in_main) and not any(in_main[index] for index in title_indices):
            # An article's title often comes just before the element that contains its body.
            for index in [
                index for index in title_indices if index < in_main.index(True)
            ][-1:]:
                in_main[index] = not blocks[index].link_chars
        return "\n".join(
            block.text for block, keep in zip(blocks, in_main, strict=True) if keep
        )

    def _nest(self, tokens: Sequence[Token], broken_ids: set[int]) -> list | int:
        """Return the (block, slot) pairs, or the ID of a class that fails to match.

        The tokens of each class instance must appear in order, within a single gap of the
        enclosing class. If two classes interleave, the lower-priority one is reported.
        """
        blocks, stack = [], []
        for token in tokens:
            class_id, rank, is_last = self._ranks.get(token.key, (None, 0, False))
            if class_id is None or class_id in broken_ids:
                if token.text:
                    blocks.append((token, stack[-1] if stack else None))
                continue
            if rank and stack[-1:] != [(class_id, rank - 1)]:
                overlaps = (class_id, rank - 1) in stack
                return (
                    min(class_id, stack[-1][0], key=self._strength.get)
                    if overlaps
                    else class_id
                )
            if rank:
                stack.pop()
            if not is_last:
                stack.append((class_id, rank))
        return stack[-1][0] if stack else blocks


def _find_main_element(
    blocks: Sequence[Token], weights: Sequence[float]
) -> Element | None:
    """Return the marked-up article, or else the innermost container with most of the content."""
    own_weights = Counter()
    subtree_weights = Counter()
    children = defaultdict(list)
    for block, weight in zip(blocks, weights, strict=True):
        own_weights[block.element] += weight
    for element, weight in own_weights.items():
        for ancestor in _self_and_ancestors(element):
            if ancestor not in subtree_weights:
                children[ancestor.parent].append(ancestor)
            subtree_weights[ancestor] += weight
    total = sum(weights)
    articles = [
        node
        for node in subtree_weights
        if node.in_article and not node.parent.in_article
    ]
    if len(articles) == 1 and subtree_weights[articles[0]] >= (1 - _MAIN_SHARE) * total:
        return articles[0]
    main_element = element = None
    while total and children[element]:
        siblings = children[element]
        element = max(siblings, key=subtree_weights.get)
        # Siblings that are paragraphs or share the element's path continue its text, however short.
        others = (sibling for sibling in siblings if sibling is not element)
        is_continued = any(
            other.tag == "p" or other.path == element.path for other in others
        )
        if (
            subtree_weights[element] < _MAIN_SHARE * total
            or is_continued
            and element.parent.parent
        ):
            break
        if element.tag in CONTAINERS or not element.parent:
            main_element = element
    return main_element


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
