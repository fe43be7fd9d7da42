"""Jobs: compositions of sources and operators over the project tables."""
