"""Graph analytics on the person-work collaboration graph and the viewer-film graph."""
