"""Writers for the tools table and its reports."""
