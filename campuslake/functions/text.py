"""Expressions that format names and numbers for display."""


def full_name(first_name: str, last_name: str) -> str:
    """Concatenate first and last name with a space; null if either is null."""
    return f"concat({first_name}, ' ', {last_name})"


def format_decimal(value: str) -> str:
    """Format a number with two decimal places, such as 71.50."""
    return f"format_number({value}, 2)"


def format_count(value: str) -> str:
    """Format an integer with thousands separators, such as 12,345."""
    return f"format_number({value}, 0)"


def format_percentage(fraction: str) -> str:
    """Format a fraction as a percentage with two decimal places, such as 12.50%."""
    return f"concat({format_decimal(f'100 * ({fraction})')}, '%')"
