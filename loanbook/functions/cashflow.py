"""Amortization and IRR formulas for level-payment loans. Rates are monthly and expressed as fractions."""


def annuity_accumulation_factor(rate: str, months: str) -> str:
    """Return the future value after `months` of one unit paid at the end of each month."""
    return f"if({rate} = 0, {months}, expm1(({months}) * log1p({rate})) / {rate})"


def balance_after(balance: str, payment: str, rate: str, months: str) -> str:
    """Return the outstanding balance after `months` full payments. It is linear in `balance` and `payment`."""
    return f"({balance} - ({payment} - {balance} * {rate}) * {annuity_accumulation_factor(rate, months)})"


def months_to_repay(balance: str, payment: str, rate: str) -> str:
    """Return the fractional number of payments until payoff, or null if `payment` does not exceed the interest."""
    months = f"-log1p(-{balance} * {rate} / {payment}) / log1p({rate})"
    return f"if({rate} = 0, {balance} / {payment}, {months})"


def irr_newton_step(
    guess: str, principal: str, payment: str, last_payment: str, months: str
) -> str:
    """Refine `guess`, an estimate of ln(1 + internal rate of return), with one step of Newton's method.

    The cash flows are `payment` each month, except for `last_payment` in the final month. All amounts must
    be positive. The log of the present value is then convex and decreasing in `guess`, so the iteration
    converges to the root from below without overshooting.
    """
    level_months = f"({months} - 1)"
    rate = f"expm1({guess})"
    discount_minus_one = f"expm1(-{level_months} * {guess})"
    annuity_factor = (
        f"coalesce(try_divide(-{discount_minus_one}, {rate}), {level_months})"
    )
    increasing_annuity_factor = (
        f"if(abs({rate}) < 1e-7, {level_months} * {months} / 2, "
        f"({annuity_factor} * (1 + {rate}) - {level_months} * (1 + {discount_minus_one})) / {rate})"
    )
    last_payment_pv = f"{last_payment} * exp(-{months} * {guess})"
    pv = f"({payment} * {annuity_factor} + {last_payment_pv})"
    return f"{guess} + ln({pv} / {principal}) * {pv} / ({payment} * {increasing_annuity_factor} + {months} * ({last_payment_pv}))"


def irr_initial_guess(
    principal: str, payment: str, last_payment: str, months: str
) -> str:
    """Return an initial guess for `irr_newton_step`: below the root, but not so far that discounting overflows."""
    step_from_zero = irr_newton_step("0D", principal, payment, last_payment, months)
    return f"greatest({step_from_zero}, ln({last_payment} / {principal}) / {months})"
