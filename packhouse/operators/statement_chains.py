"""Executor-side evaluation of dependent statement chains for ``operators.statements``.

Each task receives a range of consecutive unresolved statements. It cannot see the outcomes of the
unresolved statements before that range, so it uses three-valued logic, with None for unknown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa

# A row with a null ``test`` is a fact provided by its statement. These rows sort after the terms.
INPUT_COLUMNS = ("turn", "test", "terms", "fact", "if_known", "is_known", "open_since")
OUTCOME_SCHEMA = "turn bigint, fails boolean"

_BATCH_ROWS = 10_000


def fate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield whether each resolvable statement ``fails``. The first is always resolvable."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for outcomes in batched(_evaluate_statements(rows), _BATCH_ROWS):
        yield pa.record_batch(list(zip(*outcomes)), names=["turn", "fails"])


def _evaluate_statements(rows: Iterable[tuple]) -> Iterator[tuple[int, bool]]:
    first_turn, provided_facts = None, {}

    def evaluate_term(
        fact: str, if_known: bool, is_known: bool, open_since: int | None
    ) -> bool | None:
        known = is_known or provided_facts.get(fact, False)
        if not known and (
            known is None or open_since is not None and open_since < first_turn
        ):
            return None
        return known == if_known

    for turn, statement_rows in groupby(rows, itemgetter(0)):
        first_turn, fails = turn if first_turn is None else first_turn, False
        for (test, term_count), terms in groupby(statement_rows, itemgetter(1, 2)):
            if test is None:
                for fact in map(itemgetter(3), terms):
                    provided_facts[fact] = fails is False or provided_facts.get(fact)
                continue
            term_results = [evaluate_term(*term[3:]) for term in terms]
            if term_results.count(True) >= term_count:
                fails = True
                break
            if len(term_results) - term_results.count(False) >= term_count:
                fails = None
        if fails is not None:
            yield turn, fails
