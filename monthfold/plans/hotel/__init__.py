"""Hotel pipelines: monthly guest billing, loyalty points, and room and tour reports."""
