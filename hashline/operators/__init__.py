"""DataFrame operators of the hashtag timeline engine.

Every operator takes and returns DataFrames and adds no action, so callers can
compose them in one plan and let Catalyst prune columns and push filters down.
"""
