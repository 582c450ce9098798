"""Reports and pipelines as lazy DataFrame plans."""
