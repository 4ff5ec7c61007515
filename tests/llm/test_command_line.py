from gradmart.llm.__main__ import main
from tests.support import read_rows, get_sample_dir


def test_cli_writes_query_result(spark, tmp_path):
    input_dir = get_sample_dir("sf0.001")
    output_dir = str(tmp_path / "fingerprints")
    main(["fingerprints", input_dir, output_dir])
    assert spark.read.parquet(output_dir).count() == len(
        read_rows(input_dir, "documents")
    )
