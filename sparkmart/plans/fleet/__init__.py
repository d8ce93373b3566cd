"""Trip, stop and traffic analytics from bus position reports."""
