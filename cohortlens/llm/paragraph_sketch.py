"""Document fingerprints for paragraph-level diffs, using only built-in Spark functions.

A sketch is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Each paragraph
digest is inserted into one cell in each of three tables. A cell stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting two sketches cancels the shared paragraphs.
The difference is decoded by peeling: a pure cell holds exactly one digest, and removing that
digest from the sketch can make more cells pure.

Sketches are stored as arrays of non-empty cells, so all work is row-local and needs no shuffle.
A text with p paragraphs takes O(p log p) time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.arrays import evaluate_once, index_array
from cohortlens.llm.corpus import text_or_empty

TABLES = 3
CELLS_PER_TABLE = 16
# If decoding fails, the sketch is rebuilt with its cell count multiplied by this factor.
GROWTH_FACTOR = 4
MAX_CELLS_PER_TABLE = 1 << 40

_FIELDS = ("cell", "count", "digests", "checks")
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _make_cell(*values: Column) -> Column:
    return F.struct(
        *(value.cast("bigint").alias(name) for value, name in zip(values, _FIELDS))
    )


def _entries(digests: Column, count: int, width: Column) -> Column:
    """Return the cell updates that insert each of the ``digests`` ``count`` times."""

    def map_to_cells(digest: Column) -> Column:
        cells = (
            t * width + F.pmod(F.xxhash64(F.lit(t), digest), width)
            for t in range(TABLES)
        )
        return F.array(
            *(_make_cell(cell, F.lit(count), digest, F.hash(digest)) for cell in cells)
        )

    return F.flatten(F.transform(digests, map_to_cells))


def _sum_cells(entries: Column) -> Column:
    """Aggregate ``entries`` by cell and drop the cells that cancel to zero."""

    def add(left: Column, right: Column) -> Column:
        return _make_cell(
            left["cell"],
            left["count"] + right["count"],
            left["digests"].bitwiseXOR(right["digests"]),
            left["checks"].bitwiseXOR(right["checks"]),
        )

    def sum_sorted(ordered: Column) -> Column:
        def is_run_start(i: Column) -> Column:
            return (i == 0) | (
                F.get(ordered, i)["cell"] != F.get(ordered, i - 1)["cell"]
            )

        def sum_runs(starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(ordered))
                rest = F.slice(ordered, start + 2, end - start - 1)
                return F.aggregate(rest, F.get(ordered, start), add)

            return F.transform(starts, sum_run)

        return evaluate_once(
            F.filter(index_array(F.size(ordered)), is_run_start), sum_runs
        )

    nullable_type = f"array<struct<{', '.join(f'{name} bigint' for name in _FIELDS)}>>"
    cells = evaluate_once(F.sort_array(entries.cast(nullable_type)), sum_sorted)
    return F.filter(
        cells, lambda c: (c["count"] != 0) | (c["digests"] != 0) | (c["checks"] != 0)
    )


def paragraph_digests(text: Column, separator: str = "\n") -> Column:
    """Return the distinct 64-bit digests of a text's trimmed, non-blank paragraphs."""
    trimmed = F.transform(
        F.split(text, separator), lambda p: F.btrim(p, F.lit(_WHITE_SPACE))
    )
    paragraphs = F.filter(trimmed, lambda paragraph: paragraph != "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def sketch(digests: Column, width: Column | int = CELLS_PER_TABLE) -> Column:
    """Build a sketch of distinct ``digests`` with ``width`` cells per table."""
    return _sum_cells(_entries(digests, 1, F.lit(width)))


def to_fingerprint(cells: Column) -> Column:
    """Serialize a sketch as a bracketed list of cells, each with four decimal integers."""
    serialized = F.transform(
        cells, lambda cell: F.concat_ws(":", *(cell[name] for name in _FIELDS))
    )
    return F.concat(F.lit("["), F.array_join(serialized, ","), F.lit("]"))


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a sketch serialized by ``to_fingerprint``."""
    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit("[-0-9:]+"), 0),
        lambda cell: evaluate_once(
            F.split(cell, ":"), lambda v: _make_cell(v[0], v[1], v[2], v[3])
        ),
    )


def difference(
    old: Column, new: Column, width: Column | int = CELLS_PER_TABLE
) -> Column:
    """Decode the digests ``removed`` and ``added`` between two sketches of the same ``width``.

    Returns null if the sketches are too small to decode the difference.
    """
    width = F.lit(width)

    def make_state(cells: Column, removed: Column, added: Column) -> Column:
        return F.struct(
            cells.alias("cells"), removed.alias("removed"), added.alias("added")
        )

    def peel(state: Column, _: Column) -> Column:
        def find_pure_digests(count: int) -> Column:
            pure_cells = F.filter(
                state["cells"],
                lambda cell: (cell["count"] == count)
                & (cell["checks"] == F.hash(cell["digests"])),
            )
            return F.array_distinct(pure_cells["digests"])

        def remove_digests(decoded: Column) -> Column:
            removed, added = decoded[0], decoded[1]
            inverse_entries = _entries(removed, -1, width), _entries(added, 1, width)
            peeled = make_state(
                _sum_cells(F.concat(state["cells"], *inverse_entries)),
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
            )
            return F.when(F.size(removed) + F.size(added) > 0, peeled)

        next_state = evaluate_once(
            F.array(find_pure_digests(1), find_pure_digests(-1)), remove_digests
        )
        return F.when(F.array_size(state["cells"]) > 0, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        fields = (
            F.sort_array(state[name]).alias(name) for name in ("removed", "added")
        )
        return F.when(F.array_size(state["cells"]) == 0, F.struct(*fields))

    def peel_all(cells: Column) -> Column:
        # Each pass either permanently empties a cell or fails, so one pass per cell is enough.
        empty = F.array().cast("array<bigint>")
        return F.aggregate(cells, make_state(cells, empty, empty), peel, finish)

    negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
    return evaluate_once(_sum_cells(F.concat(old, negated)), peel_all)


def _diff_sketches(old: Column, new: Column, width: int) -> Column:
    """Retry ``difference`` with larger sketches until it decodes, recording the ``width`` used."""
    widths = [width]
    while widths[-1] < MAX_CELLS_PER_TABLE:
        widths.append(widths[-1] * GROWTH_FACTOR)

    def try_decode(acc: Column, trial_width: Column) -> Column:
        sketches = (
            F.when(trial_width == width, version["sketch"]).otherwise(
                sketch(version["digests"], trial_width)
            )
            for version in (old, new)
        )
        return F.coalesce(
            acc, difference(*sketches, trial_width).withField("width", trial_width)
        )

    null_diff = F.lit(None).cast(
        "struct<removed array<bigint>, added array<bigint>, width bigint>"
    )
    return F.aggregate(F.lit(widths), null_diff, try_decode)


def compare_versions(
    docs: DataFrame, *versions: str, width: int = CELLS_PER_TABLE, separator: str = "\n"
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare it with each text column in ``versions``.

    For a version ``v``, the struct ``v_change`` holds its ``fingerprint``, the ``removed`` and
    ``added`` paragraph digests, the sketch ``width`` used to decode them, and ``likeness``, the
    Jaccard similarity of the two paragraph sets. Equal texts have equal fingerprints, and a
    fingerprint has at most ``TABLES * width`` cells regardless of text length.

    Null text is treated as empty, and two texts without paragraphs have a ``likeness`` of 1.
    Paragraph order and duplicate paragraphs are ignored. Rows are processed independently,
    regardless of id, and empty input produces empty output. Output columns overwrite input columns
    of the same name; others pass through.
    """

    def sketch_column(column: str) -> Column:
        return evaluate_once(
            paragraph_digests(text_or_empty(column), separator),
            lambda digests: F.struct(
                digests.alias("digests"), sketch(digests, width).alias("sketch")
            ),
        )

    def compare(old: Column, new: Column) -> Column:
        def enrich_change(change: Column) -> Column:
            n_old = F.size(old["digests"])
            n_shared = n_old - F.size(change["removed"])
            n_union = n_old + F.size(change["added"])
            similarity = F.when(n_union == 0, 1.0).otherwise(n_shared / n_union)
            return change.withField("likeness", similarity).withField(
                "fingerprint", to_fingerprint(new["sketch"])
            )

        return evaluate_once(_diff_sketches(old, new, width), enrich_change)

    def compare_all(old: Column) -> Column:
        sketches = (
            F.array(*map(sketch_column, versions))
            if versions
            else F.slice(F.array(old), 1, 0)
        )
        changes = F.transform(sketches, lambda new: compare(old, new))
        return F.struct(
            to_fingerprint(old["sketch"]).alias("own"), changes.alias("changes")
        )

    # Use the inline generator so the optimizer does not recompute the result for every field.
    compared = docs.select(
        F.struct("*").alias("document"),
        F.inline(F.array(evaluate_once(sketch_column("text"), compare_all))),
    )
    document = F.col("document").withField("fingerprint", F.col("own"))
    for index, version in enumerate(versions):
        document = document.withField(f"{version}_change", F.col("changes")[index])
    return compared.select(document.alias("document")).select("document.*")
