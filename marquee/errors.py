"""The one error type that loading and saving raise."""


class MarqueeError(RuntimeError):
    """A load or save step failed; ``__cause__`` holds the underlying error."""


def require_path(path: str | None, what: str) -> str:
    """Return the path, or raise when it is NULL or blank."""
    if path is None or not str(path).strip():
        raise MarqueeError(f"{what}: path must not be null or blank")
    return str(path)
