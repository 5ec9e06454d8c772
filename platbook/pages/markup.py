"""Arrow kernel for ``panels.with_panels`` that parses a batch of pages into titled grids of cell text.

Matching nested tags requires a stack, which SQL expressions lack. A site renders its pages from a few templates,
so only *distinct* tag sequences are parsed in Python (see ``layout``). Tokenizing the batch into tags and text,
and assigning the text to cells, are vectorized over the whole batch.
"""

import re
from collections.abc import Callable, Collection
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platbook.pages.layout import PANEL_CLASS, Layout, Slots, essential_tag
from platbook.schema import MISSING_MARKERS

# Match pages where a "<" does not open a tag that ends at the next ">", and the tokens that can cause this.
_IRREGULAR_HTML_PATTERN = (
    r"""<(!--|(?i:script|style)|[^a-zA-Z/!?]|[^>]*(<|$|=\s*("[^">]*|'[^'>]*)>))"""
)
_IRREGULAR_TOKEN_PATTERN = re.compile(
    r"""<(?:
        (?P<inert> !--.*?(?:-->|\Z) | (?P<raw>script|style)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z) )
      | (?!/?[a-z][a-z0-9]*+>)
        (?: (?P<tag> [a-z/!?][^>=]*+ (?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+ ) (?P<end>>)? )?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_PLACEHOLDER_TAG = "<!>"
# Any Unicode whitespace other than a single plain space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]{2,}|[\t-\r\x{85}]|[^ \P{Z}]"


def decode_utf8(contents: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8. Invalid sequences become replacement characters, as in Spark's ``make_valid_utf8``."""
    try:
        return contents.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [content.decode(errors="replace") for content in contents.to_pylist()],
            pa.string(),
        )


def _normalize_token(token: re.Match) -> str:
    """Escape non-delimiting angle brackets, and replace comments, scripts and truncated tags with a placeholder."""
    if token["end"]:
        return "<" + token["tag"].replace("<", "&lt;").replace(">", "&gt;") + ">"
    return _PLACEHOLDER_TAG if token["inert"] or token["tag"] else "&lt;"


def _apply_masked(
    values: pa.Array, mask: pa.Array, rule: Callable[[str], str]
) -> pa.Array:
    """Apply the Python function ``rule`` only to the values selected by ``mask``."""
    replacements = [
        rule(value.decode(errors="replace"))
        for value in values.filter(mask).cast(pa.binary()).to_pylist()
    ]
    return pc.replace_with_mask(values, mask, pa.array(replacements, values.type))


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # A numeric character reference exceeds Python's digit limit for integer conversion.
        return text


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _build_list_array(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(_sizes_to_offsets(sizes), values)


def _select_list_indices(
    sizes: list[int], list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of concatenated lists, return the flat item indices and the sizes of the selected lists."""
    counts = np.array(sizes, np.int64)[list_indices]
    offsets = _sizes_to_offsets(counts)
    return (
        np.arange(offsets[-1])
        + np.repeat(_sizes_to_offsets(sizes)[list_indices] - offsets[:-1], counts),
        counts,
    )


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, memoryview]:
    _, offsets, data = strings.buffers()
    return np.frombuffer(offsets, np.int32, len(strings) + 1), memoryview(data)


def _tokenize_html(html: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the batch's tokens and the cumulative tag count at the end of each page.

    Token ``2n`` is tag ``n``, and token ``2n + 1`` is the text after it, which may be empty.
    """
    pages = pc.fill_null(html.cast(pa.string()), "")
    is_irregular = pc.match_substring_regex(pages, _IRREGULAR_HTML_PATTERN)
    pages = _apply_masked(
        pages,
        is_irregular,
        lambda page: _IRREGULAR_TOKEN_PATTERN.sub(_normalize_token, page),
    )
    # Prepend a tag to every page so that tags and text alternate across the whole batch.
    page_offsets, data = _get_string_buffers(
        pc.binary_join_element_wise(_PLACEHOLDER_TAG, pages, "")
    )
    html_bytes = np.frombuffer(data, np.uint8, page_offsets[-1])
    tag_starts = np.flatnonzero(html_bytes == ord("<"))
    tag_ends = np.flatnonzero(html_bytes == ord(">"))
    if len(tag_ends) > len(tag_starts):
        tag_ends = tag_ends[np.searchsorted(tag_ends, tag_starts)]
    token_offsets = np.full(2 * len(tag_starts) + 1, page_offsets[-1], np.int32)
    token_offsets[0:-1:2], token_offsets[1::2] = tag_starts, tag_ends + 1
    tokens = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
    )
    return tokens, np.searchsorted(tag_starts, page_offsets[1:])


def _deduplicate_tag_sequences(
    tags: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode consecutive tag sequences, returning the distinct sequences and each input's index in them."""
    tag_offsets, data = _get_string_buffers(tags)
    offsets = tag_offsets[np.append(np.column_stack([starts, stops]), len(tags))]
    with_gaps = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    sequences = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
    return sequences.dictionary.to_pylist(), sequences.indices.to_numpy()


def _find_panels(
    pieces: pa.Array, page_ends: np.ndarray, get_layouts: Callable
) -> tuple[list[Layout], np.ndarray, np.ndarray]:
    """Return the layouts found and, for each usable panel in order, its layout index and its slots' base tag index."""
    raw_tags = pieces.take(
        np.arange(0, len(pieces), 2, dtype=np.int32)
    ).dictionary_encode()
    normalized_tags = _apply_masked(
        raw_tags.dictionary, raw_tags.dictionary.is_valid(), essential_tag
    )
    tags = normalized_tags.take(raw_tags.indices)
    starts = np.flatnonzero(
        pc.match_substring(normalized_tags, PANEL_CLASS).take(raw_tags.indices)
    )
    page_ids = np.searchsorted(page_ends, starts, side="right")
    sequences, sequence_ids = _deduplicate_tag_sequences(
        tags, starts, np.minimum(np.append(starts, len(tags))[1:], page_ends[page_ids])
    )
    parse_results = list(map(get_layouts, sequences))

    # Tag sequences from one panel to the next repeat far more often than whole pages, which are the fallback.
    fallback_pages = np.unique(
        page_ids[
            ~np.array(
                [is_self_contained for _, is_self_contained in parse_results], bool
            )[sequence_ids]
        ]
    )
    page_starts = np.append(0, page_ends)[fallback_pages]
    is_parsed_by_panel = ~np.isin(page_ids, fallback_pages)
    page_sequences, page_sequence_ids = _deduplicate_tag_sequences(
        tags, page_starts, page_ends[fallback_pages]
    )
    parse_results += map(get_layouts, page_sequences)
    starts = np.append(starts[is_parsed_by_panel], page_starts)
    sequence_ids = np.append(
        sequence_ids[is_parsed_by_panel], len(sequences) + page_sequence_ids
    )

    sort_order = np.argsort(starts)
    layout_ids, counts = _select_list_indices(
        [len(layouts) for layouts, _ in parse_results], sequence_ids[sort_order]
    )
    return (
        [layout for layouts, _ in parse_results for layout in layouts],
        layout_ids,
        np.repeat(starts[sort_order], counts),
    )


def _texts(
    pieces: pa.Array,
    layout_slots: list[Slots],
    layout_ids: np.ndarray,
    starts: np.ndarray,
    separator: str,
) -> pa.DictionaryArray:
    """Extract each panel's text from its layout's slots, offset by its start tag, and decode HTML entities."""
    empty = [np.empty(0, np.int64)]
    slot_indices, counts = _select_list_indices(
        [len(slots.numbers) for slots in layout_slots], layout_ids
    )
    text_indices, _ = _select_list_indices(
        [len(slots.per_text) for slots in layout_slots], layout_ids
    )
    slot_numbers = np.concatenate([slots.numbers for slots in layout_slots] or empty)[
        slot_indices
    ]
    slots_per_text = np.concatenate(
        [slots.per_text for slots in layout_slots] or empty
    )[text_indices]
    token_indices = 2 * (slot_numbers + np.repeat(starts, counts)) + 1
    token_offsets, _ = _get_string_buffers(pieces)
    has_text = token_offsets[token_indices + 1] > token_offsets[token_indices]
    list_offsets = _sizes_to_offsets(has_text)[_sizes_to_offsets(slots_per_text)]
    fragments = pa.ListArray.from_arrays(
        list_offsets, pieces.take(token_indices[has_text])
    )
    texts = pc.binary_join(fragments, separator).dictionary_encode()
    decoded = _apply_masked(
        texts.dictionary, pc.match_substring(texts.dictionary, "&"), _decode_entities
    )
    return pa.DictionaryArray.from_arrays(texts.indices, decoded)


def _clean_texts(texts: pa.DictionaryArray) -> pa.Array:
    normalized = pc.utf8_trim(
        pc.replace_substring_regex(
            texts.dictionary, _IRREGULAR_WHITESPACE_PATTERN, " "
        ),
        " ",
    )
    return pc.if_else(
        pc.is_in(normalized, pa.array(["", *MISSING_MARKERS])), None, normalized
    ).take(texts.indices)


def parse_panels(
    html: pa.Array, get_layouts: Callable, titles: Collection[str] | None = None
) -> pa.Array:
    """Parse each page's usable panels into ``(title, header, rows, bounds)``, optionally filtered by ``titles``.

    ``get_layouts`` is ``layout.panel_layouts``, normally wrapped in a cache that persists across batches.
    """
    tokens, page_ends = _tokenize_html(html)
    layouts, layout_ids, starts = _find_panels(tokens, page_ends, get_layouts)
    panel_titles = _texts(
        tokens, [layout.title for layout in layouts], layout_ids, starts, ""
    ).dictionary_decode()
    if titles is not None:
        match_indices = pc.indices_nonzero(
            pc.is_in(panel_titles, pa.array(titles, pa.string()))
        ).to_numpy()
        layout_ids = layout_ids[match_indices]
        starts = starts[match_indices]
        panel_titles = panel_titles.take(match_indices)

    heights = np.array([layout.height for layout in layouts], dtype=np.int64)[
        layout_ids
    ]
    widths = np.array([layout.width for layout in layouts], dtype=np.int64)[layout_ids]
    has_header = np.array([layout.has_header for layout in layouts], dtype=bool)[
        layout_ids
    ]
    cells = _clean_texts(
        _texts(tokens, [layout.cells for layout in layouts], layout_ids, starts, " ")
    )
    rows = _build_list_array(cells, np.repeat(widths, heights))
    first_rows = _sizes_to_offsets(heights)[:-1]
    is_body_row = np.ones(len(rows), dtype=bool)
    is_body_row[first_rows[has_header]] = False
    headers = rows.take(pa.array(first_rows, mask=~has_header))
    bodies = _build_list_array(rows.filter(is_body_row), heights - has_header)
    bounds = pa.array([layout.bounds for layout in layouts], pa.list_(pa.int32())).take(
        layout_ids
    )
    panels = pa.StructArray.from_arrays(
        [panel_titles, headers, bodies, bounds], ["title", "header", "rows", "bounds"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, np.append(0, page_ends)), panels, mask=html.is_null()
    )
