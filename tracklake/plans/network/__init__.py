"""Artist network analyses based on track credits: guest appearances, groups and centrality."""
