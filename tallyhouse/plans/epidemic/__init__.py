"""Daily case, death and vaccination figures per location."""
