"""NumPy kernels for revaluation, each operating on a subset of accounts.

Money uses fixed-point integers (ten-thousandths) to stay exact. If int64 could overflow, a task falls back to
Python's arbitrary-precision integers. The module is pickled by value, so the executors don't need it installed.
"""

import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leaves int64 headroom for computing P&L (value + cash) and drawdown (peak - P&L).
_MAX_SAFE_MAGNITUDE = 2**60
_ACCOUNTS_PER_OUTPUT_BATCH = 500
_ROWS_PER_CHUNK = 2000


def _select_integer_dtype(*terms: np.ndarray) -> type:
    """Return a dtype that can hold any sum of the terms without overflow. The terms may be approximate."""
    return (
        np.int64
        if sum(np.abs(term.astype("float64")).sum() for term in terms)
        < _MAX_SAFE_MAGNITUDE
        else object
    )


def _to_integer_array(integral_decimals: pa.Array) -> np.ndarray:
    try:
        return integral_decimals.cast(pa.int64()).to_numpy()
    except pa.ArrowInvalid:
        return np.array(
            [int(value) for value in integral_decimals.to_pylist()], dtype=object
        )


def _to_decimal_array(units: np.ndarray, scale: int) -> pa.Array:
    unscaled = (
        pa.array(map(Decimal, units), pa.decimal128(38))
        if units.dtype == object
        else pa.array(units)
    )
    return unscaled.cast(pa.decimal128(38)).view(pa.decimal128(38, scale))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype="int32") * matrix.shape[1], matrix.ravel()
    )


def _split_low_high(ledgers: np.ndarray) -> dict[str, pa.ListArray]:
    """Encode rows of integers as ``low + high * 2**63``. For int64 input, ``high`` is left empty."""
    low, high = (
        (ledgers % 2**63, ledgers >> 63)
        if ledgers.dtype == object
        else (ledgers, ledgers[:, :0])
    )
    return {
        "low": _to_list_array(low.astype(np.int64)),
        "high": _to_list_array(high.astype(np.int64)),
    }


def _combine_low_high(ledgers: pa.StructArray) -> np.ndarray:
    low = ledgers.field("low").flatten().to_numpy().reshape(len(ledgers), -1)
    high = ledgers.field("high")
    if (has_high_bits := high.value_lengths().to_numpy() > 0).any():
        low = low.astype(object)
        low[has_high_bits] += (
            high.flatten().to_numpy().astype(object).reshape(-1, low.shape[1]) << 63
        )
    return low


def _build_history_matrix(
    rows: pa.Table, histories: pa.Table, days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the history matrix and each input row's index into it. Unknown tickers map to -1, an all-zero row."""
    matrix = (
        pc.list_flatten(histories["history"]).to_numpy().reshape(len(histories), days)
    )
    return (
        np.pad(matrix, [(0, 1), (0, 0)]),
        pc.index_in(rows["ticker"], histories["ticker"]).fill_null(-1).to_numpy(),
    )


def partial_marks(flows: pa.Table, histories: pa.Table, days: int) -> pa.Table:
    """Aggregate trades into one ledger per account: daily market values followed by daily cash flows."""
    closes, ticker_idx = _build_history_matrix(flows, histories, days)
    accounts, account_idx = np.unique(
        flows["account_id"].to_numpy(), return_inverse=True
    )
    since = flows["since"].to_numpy()
    shares = flows["shares"].to_numpy()
    cash = _to_integer_array(flows["cash"])
    dtype = _select_integer_dtype(
        shares * closes.max(axis=1, initial=1).astype("float64")[ticker_idx], cash
    )
    ledgers = np.zeros((len(accounts), 2 * days), dtype)
    first_day = np.full(len(accounts), days, "int32")
    np.add.at(ledgers, (account_idx, days + since), cash.astype(dtype))
    np.minimum.at(first_day, account_idx, since)

    # The position size after each trade stays constant until that position's next trade.
    order = np.lexsort((since, ticker_idx, account_idx))
    account_idx = account_idx[order]
    ticker_idx = ticker_idx[order]
    since = since[order]
    shares = shares[order].astype(dtype)
    is_first_trade = (np.diff(account_idx, prepend=-1) != 0) | (
        np.diff(ticker_idx, prepend=0) != 0
    )
    holdings = (
        np.cumsum(shares)
        - (np.cumsum(shares) - shares)[is_first_trade][np.cumsum(is_first_trade) - 1]
    )
    days_held = np.where(np.roll(is_first_trade, -1), days, np.roll(since, -1)) - since
    for chunk in np.array_split(
        np.arange(len(order)), len(order) // _ROWS_PER_CHUNK + 1
    ):
        row = np.repeat(chunk, days_held[chunk])
        end_offsets = np.cumsum(days_held[chunk])
        day = np.arange(len(row)) + np.repeat(
            since[chunk] + days_held[chunk] - end_offsets, days_held[chunk]
        )
        np.add.at(
            ledgers.reshape(-1),
            account_idx[row] * 2 * days + day,
            holdings[row] * closes[ticker_idx[row], day],
        )
    return pa.table(
        {"account_id": accounts, "since": first_day, **_split_low_high(ledgers)}
    )


def compute_daily_marks(
    batches: Iterator[pa.RecordBatch], epoch_days: list[int]
) -> Iterator[pa.RecordBatch]:
    """Sum each account's partial ``ledgers`` and emit one row per market date from its first trade onward."""
    dates = np.array(epoch_days, "datetime64[D]")
    for batch in batches:
        for start in range(0, len(batch), _ACCOUNTS_PER_OUTPUT_BATCH):
            accounts = batch.slice(start, _ACCOUNTS_PER_OUTPUT_BATCH)
            partials = _combine_low_high(accounts["ledgers"].flatten())
            counts = accounts["ledgers"].value_lengths().to_numpy()
            ledgers = np.add.reduceat(
                partials.astype(_select_integer_dtype(partials)),
                np.cumsum(counts) - counts,
            )
            market_value = ledgers[:, : len(dates)]
            cash = np.cumsum(ledgers[:, len(dates) :], axis=1)
            pnl = market_value + cash
            is_active = np.arange(len(dates)) >= accounts["since"].to_numpy()[:, None]
            peak = np.maximum.accumulate(np.where(is_active, pnl, pnl.min()), axis=1)
            account_idx, day = np.nonzero(is_active)
            yield pa.record_batch(
                {
                    "account_id": accounts["account_id"].take(account_idx),
                    "mark_date": dates[day],
                    "market_value": _to_decimal_array(market_value[is_active], 4),
                    "net_cashflow": _to_decimal_array(cash[is_active] // 100, 2),
                    "pnl": _to_decimal_array(pnl[is_active], 4),
                    "drawdown": _to_decimal_array((peak - pnl)[is_active], 4),
                }
            )


def partial_profits(positions: pa.Table, histories: pa.Table, days: int) -> pa.Table:
    """Aggregate priced positions into each account's position count, market value and ``profits`` per scenario."""
    positions = positions.filter(
        pc.is_in(positions["ticker"], histories["ticker"])
    ).sort_by("account_id")
    returns, ticker_idx = _build_history_matrix(positions, histories, days)
    accounts, account_idx, counts = np.unique(
        positions["account_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    values = (
        positions["shares"].to_numpy() * histories["last_close"].to_numpy()[ticker_idx]
    )
    profits = np.zeros((len(accounts), days))
    for chunk in (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, len(values), _ROWS_PER_CHUNK)
    ):
        chunk_accounts, start_offsets = np.unique(account_idx[chunk], return_index=True)
        profits[chunk_accounts] += np.add.reduceat(
            values[chunk, None] * returns[ticker_idx[chunk]], start_offsets
        )
    columns = [
        accounts,
        counts,
        np.bincount(account_idx, values).astype("float64"),
        _to_list_array(profits),
    ]
    return pa.table(columns, ["account_id", "positions", "market_value", "profits"])


def quantile_of_sum(partials: pa.Array, quantile: float) -> pa.Array:
    """Return the interpolated quantile of the element-wise sum of each list of equal-length arrays."""
    counts = partials.value_lengths().to_numpy()
    arrays = partials.flatten()
    sums = np.add.reduceat(
        arrays.flatten().to_numpy().reshape(len(arrays), -1), np.cumsum(counts) - counts
    )
    return (
        pa.array(np.quantile(sums, quantile, axis=1))
        if sums.size
        else pa.nulls(len(partials), pa.float64())
    )
