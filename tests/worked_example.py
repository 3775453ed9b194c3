"""Synthetic test dataset small enough to verify the expected results by hand.

The case and control groups differ in size, so a pooled or sample-variance formula
would produce different results.
"""

from pathlib import Path

MATRIX = """\
PATIENT_ID,DIAGNOSIS,101,102,103,104,105
P01,1,1,2,9,5,1
P02,1,2,4,7,5,NA
P03,1,3,3,8,5,3
P04,4,5,6,2,5,4
P05,4,7,5,1,5,
P06,5,9,10,3,5,8
P07,5,3,7,2,5,6
P08,2,4,4,4,5,2
P09,3,6,2,5,5,6
P10,6,8,1,6,5,7
P11,NA,2,7,4,5,9
"""

CATALOG = """\
ClusterID,name,synonyms,organism,subunits(Entrez IDs)
1,up,x,x,101;102
2,down,x,x,103
3,overlap,x,x,102;103
4,repeated,x,x,101;101
5,partial,x,x,101;999
6,unmatched,x,x,998;999
7,missing,x,x,101;105
8,padded,x,x,102; 103;
9,empty,x,x,
10,constant,x,x,104
"""

# cluster_id, t_score, mean_case, mean_control, n_case, n_control, std_case, std_control
REPORT = [
    ("1", 4.108421, 13, 5, 4, 3, 3.535534, 1.414214),
    ("8", 3.818675, 7, 3, 4, 3, 1.870829, 0.816497),
    ("4", 3.296654, 12, 4, 4, 3, 4.472136, 1.632993),
    ("5", 3.296654, 6, 2, 4, 3, 2.236068, 0.816497),
    ("7", 3.246632, 10.5, 3.333333, 4, 3, 3.840573, 1.885618),
    ("3", -1.568929, 9, 11, 4, 3, 2.549510, 0),
    ("2", -10.182338, 2, 8, 4, 3, 0.707107, 0.816497),
    ("10", None, 5, 5, 4, 3, 0, 0),
]


def write(
    output_dir: Path, matrix_csv: str = MATRIX, catalog_csv: str = CATALOG
) -> tuple[str, str]:
    """Write the matrix and catalog CSV files and return their paths."""
    (output_dir / "matrix.csv").write_text(matrix_csv, encoding="utf-8")
    (output_dir / "catalog.csv").write_text(catalog_csv, encoding="utf-8")
    return str(output_dir / "matrix.csv"), str(output_dir / "catalog.csv")
