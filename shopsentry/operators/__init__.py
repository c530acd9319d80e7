"""DataFrame-to-DataFrame transforms: cleaning, profiles, rules, counts and figures."""
