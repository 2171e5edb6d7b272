"""SQL expression builders for per-row array operations that run in near-linear time."""

_SCAN_BLOCK_SIZE = 256


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings. Each is evaluated once and may reference earlier bindings.

    A plain column is not enough: the optimiser may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(values: str, op_template: str) -> str:
    """Build SQL for a prefix scan of ``values``, with a leading zero.

    ``op_template`` must be an associative operation such as ``{} + {}``. Appending to an array
    copies it, so blocks are scanned independently and then combined with their offsets.
    """

    def scan_sql(array: str) -> str:
        next_value = op_template.format("element_at(done, -1)", "item")
        return f"aggregate({array}, array(0), (done, item) -> concat(done, array({next_value})))"

    offset_block = f"transform(slice(block, 1, {_SCAN_BLOCK_SIZE}), item -> {op_template.format('shifts[b]', 'item')})"
    return let(
        f"flatten(transform(blocks, (block, b) -> {offset_block}))",
        items=values,
        blocks=f"""transform(sequence(1, size(items) + 1, {_SCAN_BLOCK_SIZE}),
                             offset -> {scan_sql(f"slice(items, offset, {_SCAN_BLOCK_SIZE})")})""",
        shifts=scan_sql("transform(blocks, block -> element_at(block, -1))"),
    )
