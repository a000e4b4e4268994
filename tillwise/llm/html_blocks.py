"""Split an HTML page into text blocks annotated with markup metadata. Blocks are not classified here."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page regions. FURNITURE is boilerplate: anything marked up as a menu, advert, notice, comment or similar.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button iframe noscript object script select style svg template textarea title video".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th".split())

# Maps landmark tags and ARIA roles to page regions.
LANDMARKS = {"main": MAIN, "article": ARTICLE} | dict.fromkeys(
    "alert alertdialog aside banner complementary contentinfo dialog footer menu nav navigation search".split(),
    FURNITURE,
)
# Class and id tokens that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
HEADER_NAMES = frozenset({"header", "masthead"})
# Modifier classes such as has-sidebar or tag-cookies describe the content rather than the element's role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
# HTMLParser raises on numeric character references with thousands of digits, and may on unknown ``<![`` sections.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    text: str
    link_chars: int
    tag: str
    region: int


def _resolve_nested_region(outer: int, inner: int) -> int:
    """Resolve the region of a nested element. An article inside boilerplate is treated as a comment or teaser."""
    return (
        FURNITURE
        if FURNITURE in (outer, inner) and inner != MAIN
        else max(outer, inner)
    )


class Scope(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = "body"
    region: int = UNMARKED
    region_by_landmarks: int = UNMARKED
    in_header: bool = False
    in_link: bool = False
    unseen: bool = False

    def enter(self, tag: str, attributes: dict[str, str | None]) -> "Scope":
        name_tokens, role, hidden = set(), None, False
        if attributes:
            class_and_id = MODIFIER_CLASS_PATTERN.sub(
                "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
            )
            name_tokens = {
                part.lower().rstrip("0123456789")
                for part in NAME_PART_PATTERN.findall(class_and_id)
            }
            role = attributes.get("role")
            hidden = "hidden" in attributes or "display:none" in (
                attributes.get("style") or ""
            ).replace(" ", "")
        landmark = LANDMARKS.get(role, LANDMARKS.get(tag, UNMARKED))
        is_boilerplate = landmark != MAIN and (
            tag == "form" or not name_tokens.isdisjoint(BOILERPLATE_NAMES)
        )
        return Scope(
            tag,
            tag if tag in BLOCK_TAGS else self.block_tag,
            (
                FURNITURE
                if is_boilerplate
                else _resolve_nested_region(self.region, landmark)
            ),
            _resolve_nested_region(self.region_by_landmarks, landmark),
            tag not in ("article", "main")
            and (self.in_header or tag == "header" or bool(name_tokens & HEADER_NAMES)),
            self.in_link or (tag == "a" and "href" in attributes),
            self.unseen or hidden or tag in NON_CONTENT_TAGS,
        )

    def block_region(self) -> int:
        """Return the block's region. Header content is boilerplate, except for headings in main or article regions."""
        is_headline = self.region > UNMARKED and self.block_tag in HEADINGS
        return FURNITURE if self.in_header and not is_headline else self.region


class BlockParser(HTMLParser):
    """Collect the text blocks of one page. A block ends at a block-level tag or two consecutive ``<br>`` tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._scopes, self._open = [Scope()], Counter()
        self._runs: list[tuple[str, Scope]] = []
        self._after_break = self._past_headline = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in BLOCK_TAGS and self._scopes[-1].block_tag == "p":
            self.handle_endtag("p")
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self._scopes[-1].tag,
            self._scopes[-1].block_tag,
        ):
            self.handle_endtag(tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._scopes.append(self._scopes[-1].enter(tag, dict(attrs)))
            self._open[tag] += 1
        if tag == "h1" and not self._past_headline:
            self._excuse_wrappers()

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            if self._scopes[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._open[self._scopes.pop().tag] -= 1

    def handle_data(self, data):
        scope = self._scopes[-1]
        if not scope.unseen:
            self._runs.append((data, scope))
            self._after_break = self._after_break and data.isspace()

    def close(self):
        super().close()
        self._end_block()

    def _excuse_wrappers(self) -> None:
        """Treat forms and boilerplate-named elements that contain the headline as page wrappers, not boilerplate."""
        innermost = self._scopes[-1]
        if (
            innermost._replace(region=innermost.region_by_landmarks).block_region()
            != FURNITURE
        ):
            self._scopes = [
                scope._replace(region=scope.region_by_landmarks)
                for scope in self._scopes
            ]
            self._past_headline = True

    def _end_block(self) -> None:
        """Flush buffered text as a block, dropping inline boilerplate (such as share links) mixed with other text."""
        runs, self._runs = self._runs, []
        text_scopes = [scope for data, scope in runs if data.strip()]
        if not text_scopes:
            return
        primary_scope = max(text_scopes, key=Scope.block_region)
        region = primary_scope.block_region()
        runs = [(data, scope) for data, scope in runs if scope.block_region() == region]
        text = " ".join("".join(data for data, _ in runs).split())
        link_chars = sum(
            len(" ".join(data.split())) for data, scope in runs if scope.in_link
        )
        self.blocks.append(Block(text, link_chars, primary_scope.block_tag, region))


def cut_blocks(html: str | None) -> list[Block]:
    """Return the page's visible blocks in order, with character references decoded and whitespace collapsed."""
    parser = BlockParser()
    parser.feed(
        OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html or "").replace("<![", "<!-[")
    )
    parser.close()
    return parser.blocks
