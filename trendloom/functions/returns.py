"""Simple returns and the trading labels derived from them."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Three-, six- and twelve-month return horizons in trading days, counted as rows.
HORIZONS = {"ret_3m": 63, "ret_6m": 126, "ret_12m": 252}

# Three-month return thresholds for each label. Returns between Sell and Buy are labelled Hold.
BUY_THRESHOLDS = {"StrongBuy": 0.2, "Buy": 0.1}
SELL_THRESHOLDS = {"StrongSell": -0.2, "Sell": -0.1}
NEUTRAL_CLASS = "Hold"


def simple_return(price: Column, base_price: Column) -> Column:
    """Compute ``price / base_price - 1``, or null if ``base_price`` is null or zero.

    The exact formula matters because of floating-point rounding: 110 / 100 - 1 is just above 0.1
    and is labelled Buy, whereas (110 - 100) / 100 is not.
    """
    return F.try_divide(price, base_price) - 1


def forward_fill(name: str, window: WindowSpec) -> Column:
    """Return the last non-null value up to and including the current row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(name, ignorenulls=True).over(running_window)


def trailing_return(price_col: str, n_rows: int, window: WindowSpec) -> Column:
    """Compute the return of ``price_col`` relative to its value ``n_rows`` rows earlier."""
    return simple_return(F.col(price_col), F.lag(price_col, n_rows).over(window))


def return_label(three_month_return: Column) -> Column:
    """Map a three-month return to its trading label. Thresholds are exclusive."""
    value = F.nanvl(three_month_return, F.lit(None))
    buy_cases = (
        F.when(value > threshold, label) for label, threshold in BUY_THRESHOLDS.items()
    )
    sell_cases = (
        F.when(value < threshold, label) for label, threshold in SELL_THRESHOLDS.items()
    )
    return F.coalesce(*buy_cases, *sell_cases, F.lit(NEUTRAL_CLASS))
