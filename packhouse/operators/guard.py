"""Sequential validation of order-dependent requests, run on executors by ``operators.replay``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

from packhouse.functions.faults import Fault

# Kinds of fact that initialise a slice's state before its requests are replayed.
PRESENT = 1  # Version ``subject`` is installed at the start of the slice.
CONFLICTS_WITH = (
    2  # Version ``subject`` conflicts with version ``other``; both are in the slice.
)
REQUIRES = 3  # Version ``subject`` requires package ``other``.
PROVIDES = 4  # Version ``subject`` belongs to package ``other``.
BLOCKED = (
    5  # Version ``subject`` conflicts with an install that the slice never modifies.
)
HELD = 6  # Package ``subject`` has an installed version that the slice never modifies.
ROLLED_BACK = (
    7  # Transaction ``subject`` spans several slices and fails in one of them.
)

SLICE_KEY = ["env_id", "slice"]
FACT_COLUMNS = [*SLICE_KEY, "kind", "subject", "other"]
_INPUT_COLUMNS = [*FACT_COLUMNS, "turn", "version_id", "is_removal", "fault"]

_CONFLICT = int(Fault.CONFLICT)
_MISSING = int(Fault.MISSING_DEPENDENCY)
_DUPLICATE = int(Fault.DUPLICATE)
_ABSENT = int(Fault.FOREIGN_KEY)


def judge(
    columns: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Validate requests and yield their ``columns`` with ``found`` and ``lacking`` appended.

    ``found`` is the detected fault code, and ``lacking`` is the smallest missing package id.

    Each slice's rows must be contiguous: facts first, then requests in transaction (``turn``) order.
    """
    current_env_id = current_slice = None
    for batch in batches:
        faults, missing_packages = [], []
        rows = zip(
            *(
                batch[name].cast("int64").fill_null(0).to_numpy().tolist()
                for name in _INPUT_COLUMNS
            )
        )
        for (
            env_id,
            slice_no,
            kind,
            subject,
            other,
            txn_id,
            version_id,
            is_removal,
            known_fault,
        ) in rows:
            if env_id != current_env_id or slice_no != current_slice:
                current_env_id = env_id
                current_slice = slice_no
                state = _EnvironmentState()
            if kind:
                state.learn(kind, subject, other)
                continue
            fault, missing_package = state.step(
                txn_id, version_id, is_removal, known_fault
            )
            faults.append(fault)
            missing_packages.append(missing_package)
        requests = batch.filter(batch["kind"].is_null()).select(columns)
        requests = requests.append_column("found", pa.array(faults, pa.int32()))
        yield requests.append_column("lacking", pa.array(missing_packages, pa.int64()))


class _EnvironmentState:
    """The subset of an environment's state needed to replay one slice."""

    def __init__(self):
        self._told = defaultdict(set)
        self._related = defaultdict(set)
        self._present = self._told[PRESENT]
        self._turn = None
        self._turn_holds = False
        self._pending = []

    def learn(self, kind: int, subject: int, other: int) -> None:
        if kind == PROVIDES:
            self._related[kind, other].add(subject)
        elif kind in (CONFLICTS_WITH, REQUIRES):
            self._related[kind, subject].add(other)
        else:
            self._told[kind].add(subject)

    def step(
        self, txn_id: int, version_id: int, is_removal: int, known_fault: int
    ) -> tuple[int | None, int | None]:
        if txn_id != self._turn:
            if self._turn_holds:
                self._present.update(self._pending)
            self._turn, self._turn_holds, self._pending = (
                txn_id,
                txn_id not in self._told[ROLLED_BACK],
                [],
            )
        if is_removal:
            fault = None if version_id in self._present else _ABSENT
            self._present.discard(version_id)
            return fault, None
        fault, missing_package = self._obstacle(version_id)
        self._turn_holds = self._turn_holds and not (fault or known_fault)
        self._pending.append(version_id)
        return fault, missing_package

    def _obstacle(self, version_id: int) -> tuple[int | None, int | None]:
        if version_id in self._told[BLOCKED] or self._has_any(
            CONFLICTS_WITH, version_id
        ):
            return _CONFLICT, None
        for package_id in sorted(self._related.get((REQUIRES, version_id), ())):
            if package_id not in self._told[HELD] and not self._has_any(
                PROVIDES, package_id
            ):
                return _MISSING, package_id
        return (_DUPLICATE if version_id in self._present else None), None

    def _has_any(self, kind: int, key: int) -> bool:
        return not self._present.isdisjoint(self._related.get((kind, key), ()))
