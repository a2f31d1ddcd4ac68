"""Exception types raised by funnelmart."""


class DeliveryError(ValueError):
    """Raised when a CSV delivery cannot be loaded."""


class DataQualityError(RuntimeError):
    """Raised in strict mode for rows that would otherwise be quarantined, or for a failed check."""


class KeyViolation(DataQualityError):
    """Raised when a write contains a null or duplicate key. The table is left unchanged."""
