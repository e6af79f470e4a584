FROM ($merge_encounters)
