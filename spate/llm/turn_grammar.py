"""The grammar of a well-formed conversation, and a weighted CYK parser that repairs rows to match it.

Role initials must match ``(s?(ua)+)?``. The grammar is in Chomsky normal form. A nonterminal is
named by the first and last initials of its span after editing, and :data:`EMPTY_SYMBOL` is a fully
deleted span. Terminal rules keep a row, change its role or delete it. Insertions consume no row, so
they are added by taking the closure of each row's cell under the binary rules.

A chart *cell* maps each nonterminal to its minimum ``(cost, audit)``, where the audit is an edit script
with one letter per edit. Equal-cost audits of the same span are never prefixes of each other, so the
minimum audit of a span is the concatenation of the minimum audits of its parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

ChartCell = dict[str, tuple[int, str]]

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = ("su", "ua", "au")

EMPTY_SYMBOL = ""
START_SYMBOLS = (EMPTY_SYMBOL, "ua", "sa")
_FRAGMENT_SYMBOLS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_BINARY_RULES = {
    **{
        (a, b): a[0] + b[1]
        for a in _FRAGMENT_SYMBOLS
        for b in _FRAGMENT_SYMBOLS
        if a[1] + b[0] in LEGAL_PAIRS
    },
    **{
        rhs: symbol
        for symbol in (EMPTY_SYMBOL, *_FRAGMENT_SYMBOLS)
        for rhs in ((EMPTY_SYMBOL, symbol), (symbol, EMPTY_SYMBOL))
    },
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a ``truncated`` row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "Edits must cost something, and a truncated row cannot be a gain."
            )


def build_row_cell(
    role_initial: str, fault: str | None, copies: int, costs: EditCosts
) -> ChartCell:
    """Build the chart cell for a row and its consecutive duplicates, including any insertions around them."""
    edits = {EMPTY_SYMBOL: (costs.delete, DELETE)}
    if fault not in (BLANK, DUPLICATE):
        penalty = costs.truncated if fault == TRUNCATED else 0
        edits |= dict.fromkeys(("uu", "aa"), (costs.rerole + penalty, REROLE))
        if 2 * role_initial in _FRAGMENT_SYMBOLS:
            edits[2 * role_initial] = penalty, KEEP
    cell = _apply_binary_rules(
        [(edits, {EMPTY_SYMBOL: ((copies - 1) * costs.delete, (copies - 1) * DELETE)})]
    )
    insertions = {
        EMPTY_SYMBOL: (0, ""),
        **dict.fromkeys(("uu", "aa"), (costs.insert, INSERT)),
    }
    while (
        expanded := _apply_binary_rules([(insertions, cell), (cell, insertions)])
    ) != cell:
        cell = expanded
    return cell


def parse_cells(cells: Sequence[ChartCell]) -> ChartCell:
    """Combine the cells of adjacent spans into one by filling the CYK chart in order of increasing span length."""
    chart = {(start, start + 1): cell for start, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for start in range(len(cells) - length + 1):
            stop = start + length
            splits = range(start + 1, stop)
            chart[start, stop] = _apply_binary_rules(
                (chart[start, split], chart[split, stop]) for split in splits
            )
    return chart[0, len(cells)]


def placements(audit: str) -> Iterator[tuple[int, str, int | None, str | None]]:
    """Yield each repaired row's output position, edit, source position (None if inserted) and role (None if kept)."""
    starts_with_system = (len(audit) - audit.count(DELETE)) % 2
    output_position = source_position = 0
    for edit in audit:
        if edit != DELETE:
            role = ("user", "assistant")[(output_position + starts_with_system) % 2]
            yield output_position, edit, None if edit == INSERT else source_position, (
                None if edit == KEEP else role
            )
            output_position += 1
        source_position += edit != INSERT


def _apply_binary_rules(splits: Iterable[tuple[ChartCell, ChartCell]]) -> ChartCell:
    """Apply the binary rules to each pair of cells and keep the cheapest derivation of each nonterminal."""
    cell: ChartCell = {}
    for left, right in splits:
        for left_symbol, (left_cost, left_audit) in left.items():
            for right_symbol, (right_cost, right_audit) in right.items():
                if (
                    symbol := _BINARY_RULES.get((left_symbol, right_symbol))
                ) is not None:
                    candidate = left_cost + right_cost, left_audit + right_audit
                    if symbol not in cell or candidate < cell[symbol]:
                        cell[symbol] = candidate
    return cell
