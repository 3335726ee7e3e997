"""Entity resolution: match and merge related listings."""
