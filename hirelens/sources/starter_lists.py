"""Seed data for a new installation. Jobs read it from editable lookup tables."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import BACKFILL, DAILY, INPUT_SCHEMAS
from hirelens.sources.inputs import Inputs

# Countries in search order, each mapped to its site's subdomain.
COUNTRIES = {
    "United Arab Emirates": "ae",
    "Egypt": "eg",
    "Canada": "ca",
    "Australia": "au",
    "United Kingdom": "gb",
    "United States": "www",
    "Germany": "de",
    "France": "fr",
    "Italy": "it",
    "India": "in",
}

# Positions in search order, grouped by the family of technical terms used to tag them.
POSITIONS = {
    "data": [
        "Data Analyst",
        "Data Engineer",
        "Data Scientist",
        "Machine Learning Engineer",
        "Software Engineer",
    ],
    "engineering": [
        "DevOps Engineer",
        "Mechanical Engineer",
        "Electrical Engineer",
        "Mechatronics Engineer",
        "Robotics Engineer",
        "Civil Engineer",
        "Quality Engineer",
        "Biomedical Engineer",
        "Sales Engineer",
    ],
}

# Skill terms for the daily load by family, in tagging order. Surrounding spaces are significant.
SKILL_TERMS = {
    "data": [
        "Python",
        "SQL",
        "Excel",
        " R ",
        "MATLAB",
        "Power BI",
        "Tableau",
        "NoSQL",
        "Probability",
        "Statistics",
        "Algorithms",
        "Linear Algebra",
        "Java ",
        "C++",
        "Julia",
        " Scala ",
        "TensorFlow",
        "Database Management",
        "Deep Learning",
        "Cloud Computing",
        "AWS",
        "Azure",
        "Google Cloud",
        " EDA ",
        "IBM Cloud",
        "Hadoop",
        "Apache Spark",
        "Keras",
        "PyTorch",
        "Big Data",
        "Storm",
        "Flink",
        " Hive ",
        "Kafka",
        "Hevo",
        "Matillion",
        "Talend",
        "Flume",
        "Sqoop",
        "Mahout",
        "KNIME",
        "Rapid Miner",
        "Weka",
        "Informatica PowerCenter",
        " Glue",
        "Stitch",
        "Kinesis",
        "Redis Cache",
        "SAS",
        "SPSS",
        "OpenStack",
        "Openshift",
        "Qlik",
        "Tibco Spotfire",
        "Scikit",
        "Theano",
        "Catalyst",
        "XGBoost",
        "LightGBM",
        "CatBoost",
        "Fast.ai",
        "Ignite",
        "Gensim",
        "Caffe",
        "JavaScript",
        "HTML",
        "CSS",
        " C ",
        "C#",
        "Bash",
        "Shell",
        "PHP",
        "TypeScript",
        "Ruby",
        " Go ",
        "Linux",
        "Puppet",
        "Chef",
        "Ansible",
        " Git",
        "Nagios",
        "Zabbix",
        "Splunk",
        "Agile",
    ],
    "engineering": [
        "Solidworks",
        "CATIA",
        "Fusion 360",
        " CAD ",
        " FEA ",
        "CAM",
        "Inventor",
        "VBA",
        "Ansys",
        "Six Sigma",
        "Lean",
        "Excel",
        "Circuit design",
        "PLC",
        "Automation",
        "SCADA",
        "HDL",
        "Java",
        " C ",
        "C++",
        "Python",
        "MATLAB",
        "Simulink",
        "HMI",
        "CNC",
        "Eagle",
        "OrCAD",
        "Altium",
        "Octave",
        "ROS ",
        "Gazebo",
        "Fanuc",
        "Linux",
        "Opencv",
        "PID",
    ],
    "soft": [
        "Critical Thinking",
        "Communication",
        "Collaboration",
        "Presentation Skills",
        "Business knowledge",
        "Problem Solving",
        "Curiosity",
        "Research",
        "Domain knowledge",
        "Attention to detail",
        "Project management",
        "Teamwork",
        "Interpersonal skills",
        "Active learning",
        "Decision Making",
    ],
}

# Spelling overrides per vocabulary version. The backfill's "Scala" also matches "scalable".
SPELLING_OVERRIDES = {DAILY: {}, BACKFILL: {" Scala ": "Scala"}}


def build_seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return seed DataFrames by table name. ``salaries`` starts empty and is populated manually."""
    positions = [
        (name, family) for family, names in POSITIONS.items() for name in names
    ]
    seed_rows = {
        "countries": [
            (name, index, host) for index, (name, host) in enumerate(COUNTRIES.items())
        ],
        "positions": [
            (name, index, family) for index, (name, family) in enumerate(positions)
        ],
        "skill_terms": [
            (version, family, index, overrides.get(term, term))
            for version, overrides in SPELLING_OVERRIDES.items()
            for family, terms in SKILL_TERMS.items()
            for index, term in enumerate(terms)
        ],
        "stop_words": [
            (word,) for word in StopWordsRemover.loadDefaultStopWords("english")
        ],
        "salaries": [],
    }
    return {
        table: spark.createDataFrame(seed_rows[table], INPUT_SCHEMAS[table])
        for table in seed_rows
    }


def write_seed_tables(inputs: Inputs) -> None:
    """Write the seed tables to the input directory, skipping any that already exist."""
    for table, df in build_seed_tables(inputs.spark).items():
        df.coalesce(1).write.mode("ignore").parquet(inputs.path(table))
