"""Writers and Markdown renderers."""
